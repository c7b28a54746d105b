WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
),
sold AS (
    SELECT p.categoryname, CAST(date_trunc('month', orderdate) AS DATE) AS month,
        sum(coalesce(round(CAST(netprice AS DECIMAL(18,6)) * quantity, 2), 0)) AS revenue
    FROM cur JOIN products p USING (productkey) JOIN calendar_days ON calendar_date = orderdate GROUP BY 1, 2
),
months AS (
    SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM sold
),
series AS (
    SELECT c.categoryname, m.month, datediff('month', DATE '2000-01-01', m.month) AS t, month(m.month) AS season,
        coalesce(CAST(s.revenue AS DOUBLE), 0) AS y
    FROM (SELECT DISTINCT categoryname FROM sold) c CROSS JOIN months m
    LEFT JOIN sold s ON s.categoryname = c.categoryname AND s.month = m.month
),
centred AS (
    SELECT *, avg(t) OVER s AS mt, avg(y) OVER s AS my FROM series WINDOW s AS (PARTITION BY categoryname, season)
),
slopes AS (
    SELECT categoryname, sum((t - mt) * (y - my)) / sum((t - mt) * (t - mt)) AS slope
    FROM centred GROUP BY 1 HAVING count(*) >= 24
),
errors AS (
    SELECT categoryname, any_value(slope) AS slope, sqrt(avg((y - my - slope * (t - mt)) ** 2)) AS typical_error
    FROM centred JOIN slopes USING (categoryname) GROUP BY 1
),
seasons AS (SELECT DISTINCT categoryname, season, mt, my FROM centred),
coming AS (
    SELECT CAST(unnest(generate_series(max(month) + INTERVAL 1 MONTH, max(month) + INTERVAL 12 MONTH, INTERVAL 1 MONTH))
        AS DATE) AS month FROM months
)
SELECT categoryname, month, my + slope * (datediff('month', DATE '2000-01-01', month) - mt) AS forecast, typical_error
FROM errors JOIN seasons USING (categoryname) JOIN coming ON month(month) = season
