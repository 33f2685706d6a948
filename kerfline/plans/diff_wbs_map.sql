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
)
SELECT k.row_no, k.part, k.wbs, k.shipment, k.qty,
       CASE WHEN EXISTS (SELECT 1 FROM wbs_map m WHERE m.part = k.part AND m.wbs = k.wbs)
            THEN 'update' ELSE 'insert' END AS action
FROM kept k
