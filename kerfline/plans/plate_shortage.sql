WITH ordered AS (
    SELECT part, sum(qty) AS qty FROM (
        SELECT DISTINCT row_no, upper(trim(part)) AS part,
               CASE WHEN regexp_matches(order_no, '^[0-9]{7}') THEN coalesce(CAST(trunc(qty) AS BIGINT), 0) ELSE 0 END AS qty
        FROM order_export)
    GROUP BY part
),
burned AS (
    SELECT part_name, sum(qty) AS qty FROM (
        SELECT DISTINCT arc_id, upper(trim(part_name)) AS part_name, qty FROM burn_archive
        WHERE trans_type = 'SN102' AND (wo IS NULL OR wo NOT IN ('REMAKES', 'EXTRAS')))
    GROUP BY part_name
),
todo AS (
    SELECT part, o.qty - coalesce(b.qty, 0) AS pieces
    FROM ordered o LEFT JOIN burned b ON b.part_name = regexp_replace(part, '-', '_')
    WHERE o.qty > coalesce(b.qty, 0)
),
lines AS (
    SELECT CASE dir WHEN 'processed' THEN 0 WHEN 'deleted' THEN 1 ELSE 2 END AS dir_rank, file_name, line_no,
           string_split(regexp_replace(upper(line), '\r$', ''), chr(9)) AS f
    FROM conf_files
),
typed AS (
    SELECT f[1] AS part, dir_rank, file_name, line_no, upper(trim(f[7])) AS raw_material,
           try_cast(f[9] AS DECIMAL(18,3))::DOUBLE / f[5]::BIGINT * CASE f[10] WHEN 'M2' THEN 1 / 0.09290304::DOUBLE ELSE 1 END AS area
    FROM lines
    WHERE len(f) >= 12 AND regexp_full_match(f[5], '[+-]?[0-9]+') AND regexp_full_match(f[9], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND try_cast(f[5] AS BIGINT) > 0 AND try_cast(f[9] AS DECIMAL(18,3)) IS NOT NULL AND f[10] IN ('M2', 'FT2')
),
templates AS (
    SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY part ORDER BY dir_rank DESC, file_name DESC, line_no DESC) = 1
),
needs AS (
    SELECT raw_material, count(*) AS parts, sum(pieces)::BIGINT AS pieces, coalesce(sum(area * pieces), 0) AS needed
    FROM todo LEFT JOIN templates USING (part) GROUP BY raw_material
),
sheets AS (SELECT upper(trim(prime_code)) AS code, coalesce(sum(area), 0) AS on_hand FROM sheet_stock GROUP BY 1)
SELECT coalesce(raw_material, code) AS raw_material, coalesce(parts, 0) AS parts, coalesce(pieces, 0) AS pieces, coalesce(needed, 0) AS needed,
       coalesce(on_hand, 0) AS on_hand, greatest(coalesce(needed, 0) - coalesce(on_hand, 0), 0) AS short
FROM needs FULL JOIN sheets ON raw_material = code
