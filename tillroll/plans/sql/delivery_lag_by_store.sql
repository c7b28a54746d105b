WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
),
d AS (
    SELECT storekey, CAST(date_trunc('month', orderdate) AS DATE) AS order_month, deliverydate,
        date_diff('day', orderdate, deliverydate) AS lag
    FROM cur
)
SELECT s.storekey, s.countryname, d.order_month, count(*) AS lines, count(d.deliverydate) AS delivered_lines,
    avg(d.lag) AS avg_lag_days, CAST(max(d.lag) AS INTEGER) AS max_lag_days,
    count(*) FILTER (WHERE d.lag > 7) AS late_lines
FROM d JOIN stores s ON s.storekey = d.storekey
GROUP BY s.storekey, s.countryname, d.order_month
