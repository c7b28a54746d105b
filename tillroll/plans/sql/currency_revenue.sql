WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
)
SELECT upper(trim(currencycode)) AS currency, count(*) AS lines,
    CAST(sum(round(CAST(netprice AS DECIMAL(18,6)) * quantity, 2)) AS DOUBLE) AS revenue_usd,
    CAST(sum(round((CAST(quantity AS DECIMAL(38,0)) * CAST(netprice AS DECIMAL(38,6)) * CAST(exchangerate AS DECIMAL(38,6))), 2)) AS DOUBLE) AS revenue_local
FROM cur GROUP BY 1
