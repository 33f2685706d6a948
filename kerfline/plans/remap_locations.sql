WITH lines AS (
    SELECT CASE dir WHEN 'processed' THEN 0 WHEN 'deleted' THEN 1 WHEN '_temp' THEN 2 END AS dir_rank,
           file_name, line_no,
           CASE WHEN suffix(upper(line), chr(13)) THEN substr(upper(line), 1, length(upper(line)) - 1)
                ELSE upper(line) END AS line
    FROM conf_files WHERE dir IN ('processed', 'deleted', '_temp')
),
prepared AS (
    SELECT *, string_split(line, chr(9)) AS fields, split_part(line, chr(9), 1) AS name FROM lines WHERE line <> ''
)
SELECT file_name, line_no, fields[11] AS loc, fields[12] AS plant,
       CASE WHEN fields[11] = '' THEN 'RAW'
            WHEN fields[12] = 'HS02' THEN 'RAW'
            WHEN fields[12] = 'HS01' AND regexp_full_match(fields[11], '[HIJKLMNT]([1-9]|1[0-9])') THEN 'T19'
            WHEN fields[7] IN ('50/50W-0006', '50/50W-0008', '50/50W-0010', '50/50W-0012', '50/50W-0014',
                               '50/50W-0100') THEN 'T19'
            ELSE fields[11] END AS new_loc
FROM prepared WHERE len(fields) >= 12
