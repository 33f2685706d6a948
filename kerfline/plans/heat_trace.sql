WITH orders AS (
  SELECT regexp_replace(upper(trim(part)), '-', '_') AS part_name, wbs, coalesce(trunc(qty)::BIGINT, 0) AS qty
  FROM (SELECT DISTINCT row_no, part, wbs, qty FROM order_export)
), linked AS (
  SELECT h.heat_no, upper(trim(i.part_name)) AS part_name, count(DISTINCT h.program) AS programs
  FROM stock_history h JOIN in_process i ON i.program = h.program
  WHERE h.heat_no IS NOT NULL GROUP BY ALL
)
SELECT l.heat_no, l.part_name, o.wbs, l.programs, count(o.part_name) AS order_rows, coalesce(sum(o.qty), 0)::BIGINT AS qty
FROM linked l LEFT JOIN orders o ON o.part_name = l.part_name
GROUP BY l.heat_no, l.part_name, o.wbs, l.programs
