WITH wo AS (
    SELECT DISTINCT row_no, order_no, upper(trim(part)) AS part, wbs, plant, coalesce(CAST(trunc(qty) AS BIGINT), 0) AS qty,
           coalesce(regexp_matches(order_no, '^[0-9]{10}'), false) AS is_confirmed
    FROM order_export
),
burned AS (
    SELECT part_name, sum(qty) AS qty FROM (
        SELECT DISTINCT arc_id, upper(trim(part_name)) AS part_name, qty FROM burn_archive
        WHERE trans_type = 'SN102' AND (wo IS NULL OR wo NOT IN ('REMAKES', 'EXTRAS')))
    GROUP BY part_name
),
excess AS (
    SELECT part, sum(wo.qty) - greatest(coalesce(any_value(b.qty), 0), 0) AS excess
    FROM wo LEFT JOIN burned b ON b.part_name = regexp_replace(part, '-', '_')
    WHERE is_confirmed GROUP BY part
),
ranked AS (
    SELECT *, sum(qty) OVER (PARTITION BY part ORDER BY row_no DESC ROWS UNBOUNDED PRECEDING) - qty AS before
    FROM wo WHERE is_confirmed AND qty > 0
)
SELECT row_no, order_no, part, wbs, plant, qty, least(qty, excess - before)::BIGINT AS cancel_qty
FROM ranked JOIN excess USING (part) WHERE excess > before
