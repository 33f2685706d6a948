WITH d AS (
    SELECT row_no, upper(trim(part)) AS part, wbs, plant, CAST(trunc(qty) AS BIGINT) AS qty
    FROM demand_export WHERE qty IS NOT NULL
),
s AS (SELECT upper(trim(part)) AS part, wbs, plant, CAST(trunc(qty) AS BIGINT) AS qty FROM stock_export)
SELECT d.row_no, d.part, d.wbs, d.plant,
       CAST(d.qty - coalesce((SELECT sum(s.qty) FROM s WHERE s.part = d.part AND s.wbs IS NOT DISTINCT FROM d.wbs
                                                     AND s.plant IS NOT DISTINCT FROM d.plant), 0) AS BIGINT) AS qty
FROM d
WHERE d.qty - coalesce((SELECT sum(s.qty) FROM s WHERE s.part = d.part AND s.wbs IS NOT DISTINCT FROM d.wbs
                                                 AND s.plant IS NOT DISTINCT FROM d.plant), 0) > 0
