WITH burned_rows AS (
    SELECT DISTINCT arc_id, upper(trim(part_name)) AS part_name, wo, qty, arc_ts
    FROM burn_archive WHERE trans_type = 'SN102'
)
SELECT part_name, CASE WHEN wo IN ('EXTRAS', 'REMAKES') THEN wo END AS wo_class, CAST(arc_ts AS DATE) AS burn_date, sum(qty) AS qty
FROM burned_rows
GROUP BY ALL
