SELECT row_no, upper(trim(part)) AS part, plant, loc, wbs, CAST(trunc(qty) AS BIGINT) AS qty FROM stock_export
