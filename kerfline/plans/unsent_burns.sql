WITH cut AS (
  SELECT arc_id, upper(trim(part_name)) AS n, arc_ts, qty
  FROM (SELECT DISTINCT arc_id, part_name, arc_ts, qty, trans_type, wo FROM burn_archive)
  WHERE trans_type = 'SN102' AND coalesce(wo, '') NOT IN ('REMAKES', 'EXTRAS') AND qty > 0
), lines AS (
  SELECT string_split(line, chr(9)) AS f FROM conf_files WHERE dir = 'processed'
), sent AS (
  SELECT upper(trim(f[1])) AS n, f[5]::HUGEINT AS qty FROM lines WHERE len(f) >= 5 AND regexp_full_match(f[5], '[0-9]+')
), split AS (
  SELECT *, regexp_extract(n, '^[^-_]*') AS head FROM (
    SELECT arc_id, n, arc_ts, qty, NULL AS sent FROM cut UNION ALL SELECT NULL, n, NULL, NULL, qty FROM sent)
), named AS (
  SELECT *, CASE WHEN head = n THEN n ELSE right(head, 4) || '-' || substr(n, length(head) + 2) END AS name FROM split
), running AS (
  SELECT *, sum(qty) OVER (PARTITION BY name ORDER BY arc_ts, arc_id ROWS UNBOUNDED PRECEDING)
            - coalesce((sum(sent) OVER (PARTITION BY name)), 0) AS open_to FROM named
)
SELECT arc_id, name, arc_ts, qty, least(qty, open_to)::BIGINT AS open_qty FROM running WHERE arc_id IS NOT NULL AND open_to > 0
