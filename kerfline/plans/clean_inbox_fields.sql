WITH s AS (
    SELECT item_id,
           upper(translate(regexp_replace(part, '^\s+|\s+$', '', 'g'), '/|_,.''�‘\°(', '')) AS part,
           upper(translate(regexp_replace(wbs, '^\s+|\s+$', '', 'g'), '/|_,.''�‘\°(', '')) AS wbs,
           upper(translate(regexp_replace(plant, '^\s+|\s+$', '', 'g'), '/|_,.''�‘\°(', '')) AS plant,
           upper(translate(regexp_replace(qty, '^\s+|\s+$', '', 'g'), '/|_,''�‘\°(', '')) AS qty
    FROM inbox_items
),
r AS (
    SELECT item_id,
           replace(replace(translate(part, '$§', 'SS'), 'S1', 'S-1'), 'D1', 'D-1') AS part,
           replace(replace(translate(wbs, '$§', 'SS'), 'S1', 'S-1'), 'D1', 'D-1') AS wbs,
           replace(replace(translate(plant, '$§', 'SS'), 'S1', 'S-1'), 'D1', 'D-1') AS plant,
           replace(replace(translate(qty, '$§', 'SS'), 'S1', 'S-1'), 'D1', 'D-1') AS qty
    FROM s
)
SELECT item_id,
       CASE WHEN part IN ('HSO1', '4501') THEN 'HS01' WHEN part IN ('HSO2', '4502') THEN 'HS02' ELSE part END AS part,
       CASE WHEN wbs IN ('HSO1', '4501') THEN 'HS01' WHEN wbs IN ('HSO2', '4502') THEN 'HS02' ELSE wbs END AS wbs,
       CASE WHEN plant IN ('HSO1', '4501') THEN 'HS01' WHEN plant IN ('HSO2', '4502') THEN 'HS02' ELSE plant END AS plant,
       CASE WHEN qty IN ('HSO1', '4501') THEN 'HS01' WHEN qty IN ('HSO2', '4502') THEN 'HS02' ELSE qty END AS qty
FROM r
