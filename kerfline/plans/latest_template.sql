WITH lines AS (
    SELECT CASE dir WHEN 'processed' THEN 0 WHEN 'deleted' THEN 1 WHEN '_temp' THEN 2 END AS dir_rank,
           file_name, line_no,
           CASE WHEN suffix(upper(line), chr(13)) THEN substr(upper(line), 1, length(upper(line)) - 1)
                ELSE upper(line) END AS line
    FROM conf_files WHERE dir IN ('processed', 'deleted', '_temp')
),
prepared AS (
    SELECT *, string_split(line, chr(9)) AS fields, split_part(line, chr(9), 1) AS name FROM lines WHERE line <> ''
),
parts AS (SELECT DISTINCT upper(trim(part)) AS part FROM order_export),
ranked AS (
    SELECT p.name AS part, p.file_name, p.line_no, p.line,
           row_number() OVER (PARTITION BY p.name ORDER BY p.dir_rank DESC, p.file_name DESC, p.line_no DESC) AS rn
    FROM prepared p JOIN parts ON parts.part = p.name
)
SELECT part, file_name, line_no, line FROM ranked WHERE rn = 1
