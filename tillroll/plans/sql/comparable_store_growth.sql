WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
),
sold AS (
    SELECT storekey, CAST(date_trunc('month', orderdate) AS DATE) AS month,
        sum(coalesce(round(CAST(netprice AS DECIMAL(18,6)) * quantity, 2), 0)) AS revenue
    FROM cur JOIN stores s USING (storekey) JOIN calendar_days ON calendar_date = orderdate
    WHERE s.countryname <> 'Online' GROUP BY 1, 2
),
months AS (
    SELECT CAST(unnest(generate_series(min(month) + INTERVAL 12 MONTH, max(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM sold
)
SELECT countryname, m.month, count(*) AS stores, CAST(coalesce(sum(n.revenue), 0) AS DOUBLE) AS revenue,
    CAST(coalesce(sum(b.revenue), 0) AS DOUBLE) AS prior_revenue,
    CASE WHEN sum(b.revenue) <> 0 THEN
        CAST(coalesce(sum(n.revenue), 0) AS DOUBLE) / CAST(sum(b.revenue) AS DOUBLE) - 1 END AS growth
FROM stores s JOIN months m ON s.opendate <= m.month - INTERVAL 12 MONTH
    AND (s.closedate IS NULL OR s.closedate >= m.month + INTERVAL 1 MONTH)
LEFT JOIN sold n ON n.storekey = s.storekey AND n.month = m.month
LEFT JOIN sold b ON b.storekey = s.storekey AND b.month = m.month - INTERVAL 12 MONTH
WHERE s.countryname <> 'Online' GROUP BY 1, 2
