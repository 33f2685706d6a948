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
parts AS (SELECT DISTINCT upper(trim(part)) AS part FROM demand_export),
missing AS (SELECT part FROM parts WHERE part NOT IN (SELECT name FROM prepared)),
burns AS (
    SELECT DISTINCT arc_id, upper(trim(part_name)) AS part_name, arc_ts FROM burn_archive WHERE trans_type = 'SN102'
)
SELECT m.part, b.arc_ts
FROM missing m LEFT JOIN burns b ON b.part_name = regexp_replace(m.part, '-', '_')
