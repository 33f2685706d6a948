WITH wo AS (
    SELECT DISTINCT row_no, order_no, upper(trim(part)) AS part, CAST(trunc(qty) AS BIGINT) AS qty, wbs, plant
    FROM order_export
)
SELECT row_no, part, wbs, plant, qty
FROM wo
WHERE coalesce(regexp_matches(order_no, '^[0-9]{7}') AND NOT regexp_matches(order_no, '^[0-9]{10}'), false)
  AND (qty IS NULL OR qty <= 0)
