WITH pairs AS (SELECT DISTINCT fromcurrency, tocurrency FROM fx_rates)
SELECT c.calendar_date AS rate_date, p.fromcurrency, p.tocurrency
FROM pairs p CROSS JOIN calendar_days c
WHERE NOT EXISTS (
    SELECT 1 FROM fx_rates f
    WHERE f.rate_date = c.calendar_date AND f.fromcurrency = p.fromcurrency AND f.tocurrency = p.tocurrency
)
