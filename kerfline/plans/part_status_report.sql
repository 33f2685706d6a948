WITH wo AS (
    SELECT DISTINCT row_no, order_no, upper(trim(part)) AS part, CAST(trunc(qty) AS BIGINT) AS qty
    FROM order_export
),
o AS (
    SELECT part,
           sum(CASE WHEN regexp_matches(order_no, '^[0-9]{7}') AND NOT regexp_matches(order_no, '^[0-9]{10}')
                    THEN coalesce(qty, 0) ELSE 0 END) AS open,
           sum(CASE WHEN regexp_matches(order_no, '^[0-9]{10}') THEN coalesce(qty, 0) ELSE 0 END) AS confirmed
    FROM wo GROUP BY part
),
s AS (
    SELECT upper(trim(part)) AS part, sum(coalesce(CAST(trunc(qty) AS BIGINT), 0)) AS stock
    FROM stock_export GROUP BY 1
),
d AS (
    SELECT upper(trim(part)) AS part, sum(coalesce(CAST(trunc(qty) AS BIGINT), 0)) AS demand
    FROM demand_export GROUP BY 1
),
parts AS (SELECT part FROM o UNION SELECT part FROM s UNION SELECT part FROM d),
burned_rows AS (
    SELECT DISTINCT arc_id, upper(trim(part_name)) AS part_name, qty
    FROM burn_archive
    WHERE trans_type = 'SN102' AND (wo IS NULL OR wo NOT IN ('REMAKES', 'EXTRAS'))
),
by_name AS (SELECT part_name, sum(qty) AS qty FROM burned_rows GROUP BY part_name)
SELECT p.part,
       CAST(coalesce(o.open, 0) AS BIGINT) AS open,
       CAST(coalesce(o.confirmed, 0) AS BIGINT) AS confirmed,
       CAST(coalesce(b.qty, 0) AS BIGINT) AS burned,
       CAST(coalesce(s.stock, 0) AS BIGINT) AS stock,
       CAST(coalesce(d.demand, 0) AS BIGINT) AS demand
FROM parts p
LEFT JOIN o ON o.part = p.part
LEFT JOIN s ON s.part = p.part
LEFT JOIN d ON d.part = p.part
LEFT JOIN by_name b ON b.part_name = regexp_replace(p.part, '-', '_')
