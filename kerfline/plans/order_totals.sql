WITH wo AS (
    SELECT DISTINCT row_no, order_no, upper(trim(part)) AS part, coalesce(CAST(trunc(qty) AS BIGINT), 0) AS qty
    FROM order_export
)
SELECT part,
       CAST(sum(CASE WHEN regexp_matches(order_no, '^[0-9]{10}') THEN qty ELSE 0 END) AS BIGINT) AS confirmed,
       CAST(sum(CASE WHEN regexp_matches(order_no, '^[0-9]{7}') AND NOT regexp_matches(order_no, '^[0-9]{10}')
                     THEN qty ELSE 0 END) AS BIGINT) AS open
FROM wo GROUP BY part
