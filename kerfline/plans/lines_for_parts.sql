WITH lines AS (
    SELECT CASE dir WHEN 'processed' THEN 0 WHEN 'deleted' THEN 1 WHEN '_temp' THEN 2 END AS dir_rank,
           file_name, line_no,
           CASE WHEN suffix(upper(line), chr(13)) THEN substr(upper(line), 1, length(upper(line)) - 1)
                ELSE upper(line) END AS line
    FROM conf_files WHERE dir IN ('processed')
),
prepared AS (
    SELECT *, string_split(line, chr(9)) AS fields, split_part(line, chr(9), 1) AS name FROM lines WHERE line <> ''
)
SELECT file_name, line_no, name AS part, line FROM prepared
WHERE name IN (SELECT part FROM wbs_map)
