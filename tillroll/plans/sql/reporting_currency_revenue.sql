WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
),
rated AS (
    SELECT st.countryname, CAST(date_trunc('month', c.orderdate) AS DATE) AS month, c.orderdate, r.rate_date,
        CAST(netprice AS DECIMAL(18,6)) * quantity AS revenue,
        (CAST(netprice AS DECIMAL(18,6)) - CAST(unitcost AS DECIMAL(18,6))) * quantity AS profit,
        CAST(r.exchange_rate AS DECIMAL(12,6)) AS rate
    FROM cur c JOIN stores st USING (storekey)
    ASOF LEFT JOIN (SELECT * FROM fx_rates WHERE fromcurrency = 'USD' AND tocurrency = 'EUR') r
        ON c.orderdate >= r.rate_date
)
SELECT countryname, month, count(*) AS lines, CAST(round(sum(revenue), 2) AS DOUBLE) AS revenue_usd,
    CAST(round(sum(CAST(revenue AS DECIMAL(25,6)) * rate), 2) AS DOUBLE) AS revenue,
    CAST(round(sum(CAST(profit AS DECIMAL(25,6)) * rate), 2) AS DOUBLE) AS profit,
    count(*) FILTER (rate_date < orderdate) AS carried_lines, count(*) FILTER (rate_date IS NULL) AS unrated_lines
FROM rated GROUP BY countryname, month
