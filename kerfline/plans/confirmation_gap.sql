WITH wo AS (
    SELECT DISTINCT row_no, order_no, upper(trim(part)) AS part, CAST(trunc(qty) AS BIGINT) AS qty
    FROM order_export
),
totals AS (
    SELECT part,
           sum(CASE WHEN regexp_matches(order_no, '^[0-9]{10}') THEN coalesce(qty, 0) ELSE 0 END) AS confirmed
    FROM wo GROUP BY part
),
burned_rows AS (
    SELECT DISTINCT arc_id, upper(trim(part_name)) AS part_name, qty
    FROM burn_archive
    WHERE trans_type = 'SN102' AND (wo IS NULL OR wo NOT IN ('REMAKES', 'EXTRAS'))
),
by_name AS (SELECT part_name, sum(qty) AS qty FROM burned_rows GROUP BY part_name)
SELECT t.part, CAST(coalesce(b.qty, 0) - t.confirmed AS BIGINT) AS gap
FROM totals t LEFT JOIN by_name b ON b.part_name = regexp_replace(t.part, '-', '_')
WHERE coalesce(b.qty, 0) - t.confirmed > 0
  AND NOT (length(t.part) - length(replace(t.part, '-', '')) > 1 AND t.confirmed > 0)
