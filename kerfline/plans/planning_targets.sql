WITH rows AS (SELECT DISTINCT row_no, part, wbs FROM order_export),
items AS (
    SELECT part AS item FROM rows
    UNION ALL
    SELECT wbs FROM rows WHERE wbs IS NOT NULL
),
targets AS (
    SELECT DISTINCT CASE WHEN regexp_matches(item, '^([0-9]{7})[A-Za-z]-\w')
                         THEN 'D-' || regexp_extract(item, '^([0-9]{7})[A-Za-z]-\w', 1)
                         ELSE item END AS item
    FROM items WHERE item <> ''
)
SELECT item,
       CASE WHEN regexp_full_match(item, '[A-Za-z]-[0-9]{7}') THEN 'project'
            WHEN regexp_full_match(item, '[A-Za-z]-[0-9]{7}-[0-9]{5}') THEN 'wbs'
            ELSE 'unparsed' END AS kind
FROM targets
