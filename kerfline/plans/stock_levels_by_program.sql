SELECT h.program, s.prime_code, sum(coalesce(u.area, 0)) AS area, count(*) AS uses, count(DISTINCT u.sheet_id) AS sheets
FROM sheet_use u
LEFT JOIN stock_history h ON h.hist_id = u.hist_id
LEFT JOIN sheet_stock s ON s.sheet_id = u.sheet_id
GROUP BY h.program, s.prime_code
