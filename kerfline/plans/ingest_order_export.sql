SELECT DISTINCT row_no,
       regexp_replace(order_no, '\.0$', '') AS order_no,
       upper(trim(part)) AS part, descr, CAST(trunc(qty) AS BIGINT) AS qty, wbs, shipment, plant,
       CASE WHEN regexp_matches(order_no, '^[0-9]{10}') THEN 'confirmed'
            WHEN regexp_matches(order_no, '^[0-9]{7}') THEN 'open'
            ELSE 'unmatched' END AS order_class
FROM order_export
WHERE qty IS NOT NULL
