SELECT row_no, order_no, part, qty, wbs, plant, status FROM demand_export WHERE qty IS NOT NULL AND qty <> 0
