WITH countries AS (
    SELECT lower(clean) AS label, max_by(clean, (shoppers, clean)) AS spelling
    FROM (SELECT trim(nfc_normalize(countryfull)) AS clean, count(*) AS shoppers FROM shoppers GROUP BY 1)
    WHERE clean IS NOT NULL GROUP BY 1
),
states AS (
    SELECT lower(clean) AS label, max_by(clean, (shoppers, clean)) AS spelling
    FROM (SELECT trim(nfc_normalize(statefull)) AS clean, count(*) AS shoppers FROM shoppers GROUP BY 1)
    WHERE clean IS NOT NULL GROUP BY 1
)
SELECT customerkey, c.spelling AS countryfull, s.spelling AS statefull
FROM shoppers
LEFT JOIN countries c ON c.label = lower(trim(nfc_normalize(countryfull)))
LEFT JOIN states s ON s.label = lower(trim(nfc_normalize(statefull)))
