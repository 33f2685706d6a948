WITH d AS (
    SELECT row_no, upper(trim(part)) AS part, CAST(trunc(qty) AS BIGINT) AS qty, wbs, plant
    FROM demand_export WHERE qty IS NOT NULL AND qty <> 0
),
last_plant AS (SELECT part, arg_max_null(plant, row_no) AS plant FROM d GROUP BY part)
SELECT s.part, s.wbs, s.qty, l.plant
FROM (SELECT part, wbs, CAST(sum(qty) AS BIGINT) AS qty FROM d GROUP BY part, wbs) s JOIN last_plant l USING (part)
