WITH p AS (SELECT DISTINCT upper(trim(part)) AS part FROM order_export)
SELECT part,
       regexp_replace(part, '-', '_') AS nest_name,
       CASE WHEN strpos(part, '-') > 0
            THEN right(split_part(part, '-', 1), 4) || '-' || substr(part, strpos(part, '-') + 1) END AS short_name,
       left(part, 8) AS job,
       'D-' || left(part, 7) || '-' AS wbs_prefix
FROM p
