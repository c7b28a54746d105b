WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
),
l AS (
    SELECT orderkey, linenumber, orderdate, exchangerate, upper(trim(currencycode)) AS currency
    FROM cur WHERE exchangerate IS NOT NULL
),
j AS (
    SELECT l.*, f.exchange_rate AS expected_rate
    FROM l LEFT JOIN fx_rates f
      ON f.rate_date = l.orderdate AND f.fromcurrency = 'USD' AND f.tocurrency = l.currency
)
SELECT orderkey, linenumber, currency, exchangerate, expected_rate,
    CASE WHEN expected_rate IS NULL THEN 'no_rate' ELSE 'mismatch' END AS status
FROM j
WHERE expected_rate IS NULL
   OR CAST(exchangerate AS DECIMAL(18,6)) <> CAST(expected_rate AS DECIMAL(18,6))
