WITH plate AS (
    SELECT DISTINCT row_no, upper(trim(part)) AS part, wbs, shipment, CAST(trunc(qty) AS BIGINT) AS qty
    FROM order_export
    WHERE (starts_with(descr, 'PL') OR starts_with(descr, 'SHT') OR starts_with(descr, 'Sheet'))
      AND starts_with(wbs, 'D-') AND qty IS NOT NULL
),
kept AS (
    SELECT p.* FROM plate p
    WHERE EXISTS (SELECT 1 FROM wbs_map m
                  WHERE substr(m.part, 1, 8) IS NOT DISTINCT FROM substr(p.part, 1, 8)
                    AND m.shipment IS NOT DISTINCT FROM p.shipment)
),
ranked AS (
    SELECT part, wbs, shipment, qty,
           row_number() OVER (PARTITION BY part, wbs ORDER BY row_no DESC) AS rn
    FROM kept
),
last AS (SELECT part, wbs, shipment, qty FROM ranked WHERE rn = 1)
SELECT m.part, m.wbs, m.shipment, m.qty_req,
       CAST(CASE WHEN l.part IS NOT NULL THEN m.qty_req - l.qty ELSE m.qty_req END AS BIGINT) AS qty_conf
FROM wbs_map m LEFT JOIN last l ON l.part = m.part AND l.wbs = m.wbs
UNION ALL
SELECT l.part, l.wbs, CAST(l.shipment AS BIGINT), CAST(l.qty AS BIGINT), CAST(NULL AS BIGINT)
FROM last l
WHERE NOT EXISTS (SELECT 1 FROM wbs_map m WHERE m.part = l.part AND m.wbs = l.wbs)
