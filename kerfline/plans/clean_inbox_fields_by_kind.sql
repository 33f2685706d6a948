WITH d AS (
    SELECT item_id,
           translate(part, '/|_,.''�‘', '') AS p,
           translate(wbs, '/|_,.''�‘', '') AS w,
           translate(qty, '/|_,''�‘', '') AS q
    FROM inbox_items
)
SELECT item_id,
       substr(p, 1, 8) || CASE WHEN instr(p, '-') > 0 THEN substr(p, instr(p, '-')) ELSE right(p, 1) END AS part,
       replace(replace(replace(w, '\', ''), 's1', 'S-1'), 'S1', 'S-1') AS wbs,
       q AS qty
FROM d
