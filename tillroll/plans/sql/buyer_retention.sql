WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
),
lines AS (
    SELECT customerkey, CAST(date_trunc('month', orderdate) AS DATE) AS month,
        coalesce(round(CAST(netprice AS DECIMAL(18,6)) * quantity, 2), 0) AS revenue
    FROM cur WHERE customerkey IS NOT NULL
),
firsts AS (SELECT customerkey, min(month) AS first_month FROM lines GROUP BY 1),
sizes AS (SELECT first_month, count(*) AS buyers FROM firsts GROUP BY 1),
active AS (
    SELECT first_month, CAST(datediff('month', first_month, month) AS INT) AS months_since,
        count(DISTINCT customerkey) AS active_buyers, sum(revenue) AS revenue
    FROM lines JOIN firsts USING (customerkey) GROUP BY 1, 2
)
SELECT first_month, months_since, buyers, active_buyers, active_buyers / buyers AS retention,
    CAST(revenue AS DOUBLE) AS revenue,
    CAST(sum(revenue) OVER (PARTITION BY first_month ORDER BY months_since) AS DOUBLE) / buyers AS value_per_buyer
FROM active JOIN sizes USING (first_month)
