WITH codes(prime_code) AS (
    VALUES ('50/50W-0004'), ('50/50W-0006'), ('50/50W-0008'), ('50/50W-0010'), ('50/50W-0012'), ('50/50W-0014')
),
sheets AS (SELECT * FROM sheet_stock WHERE prime_code IN (SELECT prime_code FROM codes))
SELECT prime_code, loc, CAST(round(coalesce(sum(area), 0), 3) AS DECIMAL(18, 3)) AS area, count(*) AS sheets
FROM sheets
GROUP BY prime_code, loc
UNION ALL
SELECT prime_code, NULL, CAST(0 AS DECIMAL(18, 3)), 0
FROM codes
WHERE prime_code NOT IN (SELECT prime_code FROM sheets)
