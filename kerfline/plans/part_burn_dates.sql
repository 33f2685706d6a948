WITH wo AS (SELECT DISTINCT row_no, order_no, upper(trim(part)) AS part FROM order_export),
names AS (
    SELECT DISTINCT regexp_replace(part, '-', '_') AS part_name FROM wo
    WHERE regexp_matches(order_no, '^[0-9]{7}') AND NOT regexp_matches(order_no, '^[0-9]{10}')
)
SELECT DISTINCT CAST(arc_ts AS DATE) AS burn_date
FROM burn_archive b JOIN names n ON upper(trim(b.part_name)) = n.part_name
WHERE b.trans_type = 'SN102'
ORDER BY burn_date
