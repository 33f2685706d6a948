WITH wo AS (SELECT DISTINCT row_no, order_no, upper(trim(part)) AS part FROM order_export)
SELECT i.program, list(w.part ORDER BY w.row_no) AS parts
FROM wo w JOIN in_process i ON upper(trim(i.part_name)) = regexp_replace(w.part, '-', '_')
WHERE NOT coalesce(regexp_matches(w.order_no, '^[0-9]{10}'), false)
GROUP BY i.program
