WITH parts AS (SELECT DISTINCT upper(trim(part)) AS part FROM order_export),
burned_rows AS (
    SELECT DISTINCT arc_id, upper(trim(part_name)) AS part_name, qty
    FROM burn_archive
    WHERE trans_type = 'SN102' AND (wo IS NULL OR wo NOT IN ('REMAKES', 'EXTRAS'))
),
by_name AS (SELECT part_name, sum(qty) AS qty FROM burned_rows GROUP BY part_name)
SELECT p.part, CAST(coalesce(b.qty, 0) AS BIGINT) AS burned
FROM parts p LEFT JOIN by_name b ON b.part_name = regexp_replace(p.part, '-', '_')
