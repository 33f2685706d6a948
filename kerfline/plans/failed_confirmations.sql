WITH wo AS (
    SELECT DISTINCT row_no, order_no, upper(trim(part)) AS part, CAST(trunc(qty) AS BIGINT) AS qty, wbs, plant
    FROM order_export
),
confirmed AS (
    SELECT part, wbs, sum(coalesce(qty, 0)) AS budget FROM wo WHERE coalesce(regexp_matches(order_no, '^[0-9]{10}'), false) GROUP BY part, wbs
),
lines AS (
    SELECT CASE dir WHEN 'processed' THEN 0 WHEN 'deleted' THEN 1 WHEN '_temp' THEN 2 END AS dir_rank,
           file_name, line_no,
           CASE WHEN suffix(upper(line), chr(13)) THEN substr(upper(line), 1, length(upper(line)) - 1)
                ELSE upper(line) END AS line
    FROM conf_files WHERE dir IN ('processed')
),
prepared AS (
    SELECT *, string_split(line, chr(9)) AS fields, split_part(line, chr(9), 1) AS name FROM lines WHERE line <> ''
),
sent AS (
    SELECT file_name, line_no, name AS part, fields[3] AS wbs, TRY_CAST(fields[5] AS BIGINT) AS qty, line, fields
    FROM prepared
    WHERE len(fields) >= 5 AND regexp_full_match(fields[5], '[+-]?[0-9]+')
      AND name IN (SELECT part FROM confirmed) AND TRY_CAST(fields[5] AS BIGINT) IS NOT NULL
),
ranked_sent AS (
    SELECT s.*, coalesce(c.budget, 0) AS budget,
           sum(s.qty) OVER (PARTITION BY s.part, s.wbs ORDER BY s.file_name, s.line_no) AS hi
    FROM sent s LEFT JOIN confirmed c ON c.part = s.part AND c.wbs IS NOT DISTINCT FROM s.wbs
),
residuals AS (
    SELECT file_name, line_no, part, wbs, line, fields, CAST(least(qty, hi - budget) AS BIGINT) AS residual
    FROM ranked_sent WHERE least(qty, hi - budget) > 0
),
buckets AS (
    SELECT part, wbs, sum(qty) AS qty, min(row_no) AS first_row_no FROM wo WHERE coalesce(regexp_matches(order_no, '^[0-9]{7}') AND NOT regexp_matches(order_no, '^[0-9]{10}'), false)
    GROUP BY part, wbs HAVING sum(qty) > 0
),
dr AS (SELECT *, sum(residual) OVER (PARTITION BY part ORDER BY file_name, line_no) AS hi FROM residuals),
sr AS (SELECT *, sum(qty) OVER (PARTITION BY part ORDER BY first_row_no DESC) AS hi FROM buckets),
pieces AS (
    SELECT dr.file_name, dr.line_no, dr.part, dr.wbs, sr.wbs AS alloc_wbs, dr.fields,
           CAST(least(dr.hi, sr.hi) - greatest(dr.hi - dr.residual, sr.hi - sr.qty) AS BIGINT) AS qty
    FROM dr JOIN sr ON dr.part = sr.part AND dr.hi - dr.residual < sr.hi AND sr.hi - sr.qty < dr.hi
)
SELECT part, wbs, qty, alloc_wbs,
       array_to_string(list_transform(fields, lambda x, i: CASE WHEN i = 5 THEN CAST(qty AS VARCHAR) ELSE x END),
                       chr(9)) AS line
FROM pieces
