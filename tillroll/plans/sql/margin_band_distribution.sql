WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
),
m AS (
    SELECT *,
        round(CAST(netprice AS DECIMAL(18,6)) * quantity, 2) AS revenue,
        round(CAST(unitcost AS DECIMAL(18,6)) * quantity, 2) AS cost,
        round(CAST(netprice AS DECIMAL(18,6)) * quantity
              - CAST(unitcost AS DECIMAL(18,6)) * quantity, 2) AS profit,
        CASE WHEN round(CAST(netprice AS DECIMAL(18,6)) * quantity, 2) <> 0 THEN
            CAST(round(CAST(netprice AS DECIMAL(18,6)) * quantity
                       - CAST(unitcost AS DECIMAL(18,6)) * quantity, 2) AS DOUBLE)
            / CAST(round(CAST(netprice AS DECIMAL(18,6)) * quantity, 2) AS DOUBLE)
        END AS ratio
    FROM cur
)
SELECT CASE
        WHEN revenue IS NULL OR profit IS NULL THEN NULL
        WHEN revenue = 0 THEN 'No Revenue'
        WHEN sign(revenue) * (profit * 100 - revenue * 25) < 0 THEN '< 25%'
        WHEN sign(revenue) * (profit * 100 - revenue * 35) <= 0 THEN '25% - 35%'
        WHEN sign(revenue) * (profit * 100 - revenue * 45) <= 0 THEN '35% - 45%'
        WHEN sign(revenue) * (profit * 100 - revenue * 55) <= 0 THEN '45% - 55%'
        WHEN sign(revenue) * (profit * 100 - revenue * 65) <= 0 THEN '55% - 65%'
        WHEN sign(revenue) * (profit * 100 - revenue * 75) <= 0 THEN '65% - 75%'
        ELSE '> 75%'
    END AS margin_band, count(*) AS item_count
FROM m GROUP BY 1
