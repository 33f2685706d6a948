WITH pairs AS (
    SELECT p.machine, p.program, d.row_no, coalesce(CAST(trunc(d.qty) AS BIGINT), 0) AS qty
    FROM demand_export d
    JOIN in_process i ON upper(trim(i.part_name)) = regexp_replace(upper(trim(d.part)), '-', '_')
    JOIN nest_programs p ON p.program = i.program
),
per_row AS (SELECT DISTINCT machine, row_no, qty FROM pairs)
SELECT r.machine, c.programs, r.demand_rows, r.qty
FROM (SELECT machine, count(*) AS demand_rows, CAST(sum(qty) AS BIGINT) AS qty FROM per_row GROUP BY machine) r
JOIN (SELECT machine, count(DISTINCT program) AS programs FROM pairs GROUP BY machine) c
  ON r.machine IS NOT DISTINCT FROM c.machine
