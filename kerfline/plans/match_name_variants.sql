WITH lines AS (
    SELECT CASE dir WHEN 'processed' THEN 0 WHEN 'deleted' THEN 1 WHEN '_temp' THEN 2 END AS dir_rank,
           file_name, line_no,
           CASE WHEN suffix(upper(line), chr(13)) THEN substr(upper(line), 1, length(upper(line)) - 1)
                ELSE upper(line) END AS line
    FROM conf_files WHERE dir IN ('processed', 'deleted')
),
prepared AS (
    SELECT *, string_split(line, chr(9)) AS fields, split_part(line, chr(9), 1) AS name FROM lines WHERE line <> ''
),
parts AS (SELECT DISTINCT upper(trim(part)) AS part FROM demand_export),
shorts AS (
    SELECT right(split_part(part, '-', 1), 4) || '-' || substr(part, strpos(part, '-') + 1) AS key, max(part) AS part
    FROM parts WHERE strpos(part, '-') > 0 GROUP BY 1
),
lookup AS (
    SELECT key, part FROM shorts
    UNION ALL
    SELECT part, part FROM parts WHERE part NOT IN (SELECT key FROM shorts)
),
keys AS (
    SELECT DISTINCT p.*, k.key FROM prepared p,
    unnest([
        p.name,
        CASE WHEN strpos(substr(p.name, 6), '-') > 0 THEN substr(p.name, 1, 4 + strpos(substr(p.name, 6), '-'))
             ELSE substr(p.name, 1, length(p.name) - 1) END,
        CASE WHEN strpos(substr(p.name, 10), '-') > 0 THEN substr(p.name, 1, 8 + strpos(substr(p.name, 10), '-'))
             ELSE substr(p.name, 1, length(p.name) - 1) END,
        CASE WHEN len(string_split(p.name, '-')) >= 4
             THEN split_part(p.name, '-', 1) || '-' || split_part(p.name, '-', 4) END
    ]) AS k(key)
),
matched AS (
    SELECT l.part, k.dir_rank, k.file_name, k.line_no, k.line,
           row_number() OVER (PARTITION BY l.part ORDER BY k.dir_rank DESC, k.file_name DESC, k.line_no DESC) AS rn
    FROM keys k JOIN lookup l ON l.key = k.key
)
SELECT part, file_name, line_no, line FROM matched WHERE rn = 1
