WITH d AS (SELECT DISTINCT * FROM order_lines)
SELECT orderdate,
    count(*) FILTER (WHERE loaded_at < CAST(orderdate + INTERVAL 3 DAY AS TIMESTAMPTZ)) AS on_time_rows,
    count(*) FILTER (WHERE loaded_at >= CAST(orderdate + INTERVAL 3 DAY AS TIMESTAMPTZ)) AS late_rows,
    CAST(max(CAST(timezone('UTC', loaded_at) AS DATE) - orderdate) AS INTEGER) AS max_delay_days
FROM d GROUP BY orderdate
