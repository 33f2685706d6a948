WITH d AS (SELECT upper(trim(part)) AS part, wbs FROM demand_export WHERE qty IS NOT NULL),
s AS (SELECT row_no, upper(trim(part)) AS part, plant, wbs, CAST(trunc(qty) AS BIGINT) AS qty FROM stock_export)
SELECT row_no, part, plant, wbs, qty FROM s
WHERE qty > 0
  AND EXISTS (SELECT 1 FROM d WHERE d.part = s.part)
  AND NOT EXISTS (SELECT 1 FROM d WHERE d.part = s.part AND d.wbs IS NOT DISTINCT FROM s.wbs)
