WITH parts AS (SELECT DISTINCT upper(trim(part)) AS part FROM order_export),
pat AS (SELECT part, '%' || regexp_replace(substr(part, 5), '-', '%') AS pattern FROM parts),
burned_rows AS (
    SELECT DISTINCT arc_id, upper(trim(part_name)) AS part_name, qty
    FROM burn_archive
    WHERE trans_type = 'SN102' AND (wo IS NULL OR wo <> 'EXTRAS')
      AND arc_ts < TIMESTAMP '2026-07-01 04:30:00'
),
by_name AS (SELECT part_name, sum(qty) AS qty FROM burned_rows GROUP BY part_name),
matched AS (
    SELECT p.part, sum(b.qty) AS qty
    FROM pat p JOIN by_name b ON b.part_name LIKE p.pattern
    GROUP BY p.part
)
SELECT p.part, CAST(coalesce(m.qty, 0) AS BIGINT) AS burned
FROM parts p LEFT JOIN matched m USING (part)
