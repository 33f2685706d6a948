WITH wo AS (
    SELECT DISTINCT row_no, order_no, upper(trim(part)) AS part, wbs, coalesce(CAST(trunc(qty) AS BIGINT), 0) AS qty
    FROM order_export
)
SELECT CASE WHEN regexp_matches(order_no, '^[0-9]{10}') THEN 'confirmed'
            WHEN regexp_matches(order_no, '^[0-9]{7}') THEN 'open'
            ELSE 'unmatched' END AS order_class,
       part, wbs, CAST(sum(qty) AS BIGINT) AS qty, min(row_no) AS first_row_no
FROM wo GROUP BY ALL
