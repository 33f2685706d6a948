SELECT row_no, order_no, upper(trim(part)) AS part, CAST(trunc(qty) AS BIGINT) AS qty, wbs, plant, status
FROM demand_export WHERE qty IS NOT NULL
