SELECT statefull AS state, count(DISTINCT customerkey) AS customer_count
FROM shoppers WHERE countryfull = 'United States' GROUP BY statefull
