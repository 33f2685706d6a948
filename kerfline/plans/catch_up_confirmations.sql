WITH wo AS (
    SELECT DISTINCT row_no, order_no, upper(trim(part)) AS part, CAST(trunc(qty) AS BIGINT) AS qty, wbs, plant
    FROM order_export
),
totals AS (
    SELECT part, sum(CASE WHEN coalesce(regexp_matches(order_no, '^[0-9]{10}'), false) THEN coalesce(qty, 0) ELSE 0 END) AS confirmed FROM wo GROUP BY part
),
open_parts AS (SELECT DISTINCT part FROM wo WHERE coalesce(regexp_matches(order_no, '^[0-9]{7}') AND NOT regexp_matches(order_no, '^[0-9]{10}'), false)),
pat AS (SELECT part, '%' || regexp_replace(substr(part, 5), '-', '%') AS pattern FROM open_parts),
burned_rows AS (
    SELECT DISTINCT arc_id, upper(trim(part_name)) AS part_name, qty
    FROM burn_archive
    WHERE trans_type = 'SN102' AND (wo IS NULL OR wo <> 'EXTRAS')
      AND arc_ts < TIMESTAMP '2026-07-01 04:30:00'
),
by_name AS (SELECT part_name, sum(qty) AS qty FROM burned_rows GROUP BY part_name),
burned AS (
    SELECT p.part, coalesce(sum(b.qty), 0) AS burned
    FROM pat p LEFT JOIN by_name b ON b.part_name LIKE p.pattern GROUP BY p.part
),
need AS (
    SELECT b.part, b.burned - t.confirmed AS need FROM burned b JOIN totals t USING (part)
    WHERE b.burned - t.confirmed > 0
),
open_rows AS (SELECT * FROM wo WHERE coalesce(regexp_matches(order_no, '^[0-9]{7}') AND NOT regexp_matches(order_no, '^[0-9]{10}'), false) AND qty > 0),
ranked AS (
    SELECT o.*, n.need, sum(o.qty) OVER (PARTITION BY o.part ORDER BY o.wbs NULLS FIRST, o.qty, o.plant NULLS FIRST, o.row_no) AS hi
    FROM open_rows o JOIN need n USING (part)
),
pieces AS (
    SELECT part, wbs, plant, CAST(least(qty, need - (hi - qty)) AS BIGINT) AS qty
    FROM ranked WHERE hi - qty < need
),
lines AS (
    SELECT CASE dir WHEN 'processed' THEN 0 WHEN 'deleted' THEN 1 WHEN '_temp' THEN 2 END AS dir_rank,
           file_name, line_no,
           CASE WHEN suffix(upper(line), chr(13)) THEN substr(upper(line), 1, length(upper(line)) - 1)
                ELSE upper(line) END AS line
    FROM conf_files WHERE dir IN ('processed', 'deleted', '_temp')
),
prepared AS (
    SELECT *, string_split(line, chr(9)) AS fields, split_part(line, chr(9), 1) AS name FROM lines WHERE line <> ''
),
templates AS (
    SELECT name AS part, fields,
           row_number() OVER (PARTITION BY name ORDER BY dir_rank DESC, file_name DESC, line_no DESC) AS rn
    FROM prepared WHERE name IN (SELECT part FROM pieces)
),
usable AS (
    SELECT part, fields, CAST(fields[5] AS BIGINT) AS tq, CAST(fields[9] AS DECIMAL(38,6)) AS ta FROM templates
    WHERE rn = 1 AND len(fields) >= 12
      AND regexp_full_match(fields[5], '[+-]?[0-9]+')
      AND regexp_full_match(fields[9], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND TRY_CAST(fields[5] AS BIGINT) <> 0
),
scaled AS (
    SELECT s.part, s.wbs, CAST(s.qty AS BIGINT) AS qty, s.plant, u.fields,
           CAST(CAST((abs(CAST(u.ta * 1000000 AS HUGEINT) * s.qty) * 2 + abs(u.tq * 1000))
                     // (abs(u.tq * 1000) * 2)
                     * sign(CAST(u.ta * 1000000 AS HUGEINT) * s.qty) * sign(u.tq) AS DECIMAL(38,0)) / 1000
                AS DECIMAL(18,3)) AS area
    FROM pieces s JOIN usable u USING (part)
)
SELECT part, wbs, qty, plant, area,
       array_to_string(list_transform(fields, lambda x, i:
           CASE i WHEN 1 THEN part WHEN 3 THEN coalesce(wbs, '') WHEN 5 THEN CAST(qty AS VARCHAR)
                  WHEN 9 THEN regexp_replace(CAST(area AS VARCHAR), '0{1,2}$', '')
                  WHEN 12 THEN coalesce(plant, '') ELSE x END), chr(9)) AS line
FROM scaled
