WITH wo AS (
    SELECT DISTINCT row_no, order_no, upper(trim(part)) AS part, CAST(trunc(qty) AS BIGINT) AS qty, wbs, plant
    FROM order_export
),
totals AS (
    SELECT part, sum(CASE WHEN coalesce(regexp_matches(order_no, '^[0-9]{10}'), false) THEN coalesce(qty, 0) ELSE 0 END) AS confirmed FROM wo GROUP BY part
),
burned_rows AS (
    SELECT DISTINCT arc_id, upper(trim(part_name)) AS part_name, qty
    FROM burn_archive
    WHERE trans_type = 'SN102' AND (wo IS NULL OR wo NOT IN ('REMAKES', 'EXTRAS'))
),
by_name AS (SELECT part_name, sum(qty) AS qty FROM burned_rows GROUP BY part_name),
need AS (
    SELECT t.part, coalesce(b.qty, 0) - t.confirmed AS need
    FROM totals t LEFT JOIN by_name b ON b.part_name = regexp_replace(t.part, '-', '_')
    WHERE coalesce(b.qty, 0) - t.confirmed > 0
),
open_rows AS (SELECT * FROM wo WHERE coalesce(regexp_matches(order_no, '^[0-9]{7}') AND NOT regexp_matches(order_no, '^[0-9]{10}'), false) AND qty > 0),
ranked AS (
    SELECT o.*, n.need, sum(o.qty) OVER (PARTITION BY o.part ORDER BY o.wbs NULLS FIRST, o.qty, o.plant NULLS FIRST, o.row_no) AS hi
    FROM open_rows o JOIN need n USING (part)
)
SELECT row_no, part, wbs, plant, CAST(least(qty, need - (hi - qty)) AS BIGINT) AS qty
FROM ranked WHERE hi - qty < need
