WITH wo AS (SELECT DISTINCT row_no, order_no, upper(trim(part)) AS part FROM order_export),
names AS (SELECT DISTINCT upper(trim(part_name)) AS part_name FROM in_process)
SELECT row_no, order_no, part FROM wo
WHERE NOT coalesce(regexp_matches(order_no, '^[0-9]{10}'), false)
  AND regexp_replace(part, '-', '_') NOT IN (SELECT part_name FROM names)
