WITH w AS (SELECT DISTINCT row_no, coalesce(order_no, '') AS item FROM order_export)
SELECT DISTINCT item FROM w WHERE item <> '' ORDER BY item
