SELECT geoareakey, countryname, state, count(*) AS stores
FROM stores
WHERE closedate IS NULL AND countryname <> 'Online'
GROUP BY geoareakey, countryname, state
