SELECT countryname, countrycode, sum(squaremeters) AS total_squaremeters_by_country
FROM stores GROUP BY countryname, countrycode
