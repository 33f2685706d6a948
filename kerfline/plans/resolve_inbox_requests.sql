WITH d AS (
    SELECT item_id,
           translate(part, '/|_,.''�‘', '') AS p,
           translate(wbs, '/|_,.''�‘', '') AS w,
           translate(qty, '/|_,''�‘', '') AS q
    FROM inbox_items
),
cleaned AS (
    SELECT item_id,
           substr(p, 1, 8) || CASE WHEN instr(p, '-') > 0 THEN substr(p, instr(p, '-')) ELSE right(p, 1) END AS part,
           replace(replace(replace(w, '\', ''), 's1', 'S-1'), 'S1', 'S-1') AS wbs,
           try_cast(q AS DOUBLE) AS qd
    FROM d
),
accepted AS (
    SELECT item_id, part, wbs, CAST(trunc(qd) AS BIGINT) AS qty
    FROM cleaned
    WHERE qd IS NOT NULL AND NOT isnan(qd) AND isfinite(qd) AND qd >= 0
),
fit AS (
    SELECT a.*,
           (SELECT min(c.row_no) FROM wbs_candidates c
            WHERE c.part = a.part AND c.shipment = right(a.wbs, 2) AND c.qty <= a.qty) AS first_fit
    FROM accepted a
),
served AS (
    SELECT item_id, part, qty,
           min(first_fit) OVER (PARTITION BY part, right(wbs, 2) ORDER BY item_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cand
    FROM fit
)
SELECT s.item_id, s.part, c.wbs, s.qty
FROM served s LEFT JOIN wbs_candidates c ON c.row_no = s.cand
