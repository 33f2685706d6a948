SELECT DISTINCT row_no, order_no,
       CASE WHEN regexp_matches(order_no, '^[0-9]{10}') THEN 'confirmed'
            WHEN regexp_matches(order_no, '^[0-9]{7}') THEN 'open'
            ELSE 'unmatched' END AS order_class
FROM order_export
