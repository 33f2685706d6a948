WITH active AS (
    SELECT upper(trim(i.part_name)) AS part_name FROM in_process i JOIN nest_programs p USING (program)
)
SELECT row_no, order_no, upper(trim(part)) AS part, qty, wbs, plant
FROM demand_export d
WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.part_name = regexp_replace(upper(trim(d.part)), '-', '_'))
