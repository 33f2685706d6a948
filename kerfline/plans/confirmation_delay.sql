WITH cut AS (
    SELECT arc_id, upper(trim(part_name)) AS n, arc_ts, qty
    FROM (SELECT DISTINCT arc_id, part_name, arc_ts, qty, trans_type, wo FROM burn_archive)
    WHERE trans_type = 'SN102' AND coalesce(wo, '') NOT IN ('REMAKES', 'EXTRAS') AND qty > 0
),
lines AS (
    SELECT file_name, line_no, string_split(line, chr(9)) AS f,
           try_strptime(regexp_extract(file_name, '^Production_([0-9]{14})', 1), '%Y%m%d%H%M%S') AS sent_at
    FROM conf_files WHERE dir = 'processed'
),
sent AS (
    SELECT file_name, line_no, sent_at, upper(trim(f[1])) AS n, f[5]::BIGINT AS qty
    FROM lines WHERE len(f) >= 5 AND regexp_full_match(f[5], '[0-9]+') AND f[5]::BIGINT > 0 AND sent_at IS NOT NULL
),
short AS (
    SELECT n, CASE WHEN head = n THEN n ELSE right(head, 4) || '-' || substr(n, length(head) + 2) END AS name
    FROM (SELECT n, regexp_extract(n, '^[^-_]*') AS head FROM (SELECT n FROM cut UNION SELECT n FROM sent))
),
c AS (
    SELECT *, sum(qty) OVER (PARTITION BY name ORDER BY arc_ts, arc_id ROWS UNBOUNDED PRECEDING) AS hi FROM cut JOIN short USING (n)
),
s AS (
    SELECT *, sum(qty) OVER (PARTITION BY name ORDER BY sent_at, file_name, line_no ROWS UNBOUNDED PRECEDING) AS hi FROM sent JOIN short USING (n)
),
pairs AS (
    SELECT strftime(arc_ts, '%Y-%m') AS month, (epoch_us(sent_at) - epoch_us(arc_ts)) / 3.6e9 AS hours,
           least(c.hi, s.hi) - greatest(c.hi - c.qty, s.hi - s.qty) AS pieces
    FROM c JOIN s ON c.name = s.name AND c.hi - c.qty < s.hi AND s.hi - s.qty < c.hi
),
ranked AS (
    SELECT *, sum(pieces) OVER (PARTITION BY month ORDER BY hours) AS upto, sum(pieces) OVER (PARTITION BY month) AS total FROM pairs
),
waits AS (
    SELECT month, sum(pieces)::BIGINT AS sent, coalesce(sum(pieces) FILTER (hours < 0), 0)::BIGINT AS early,
           min(hours) FILTER (2 * upto >= total) AS median_hours, min(hours) FILTER (10 * upto >= 9 * total) AS p90_hours
    FROM ranked GROUP BY month
)
SELECT month, cut, coalesce(sent, 0) AS sent, coalesce(early, 0) AS early, median_hours, p90_hours
FROM (SELECT strftime(arc_ts, '%Y-%m') AS month, sum(qty)::BIGINT AS cut FROM cut GROUP BY 1) LEFT JOIN waits USING (month)
