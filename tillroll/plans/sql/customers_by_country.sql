SELECT countryfull AS country, count(DISTINCT customerkey) AS customer_count
FROM shoppers GROUP BY countryfull
