WITH patches AS (
    SELECT program, 'NH' || program AS heat_no, 'NB' || coalesce(machine, '') AS bin_no
    FROM nest_programs
    WHERE created_at >= TIMESTAMP '2026-03-01' AND created_at < TIMESTAMP '2026-04-01'
)
SELECT h.hist_id, h.source, h.program,
       CASE WHEN p.program IS NOT NULL THEN p.heat_no ELSE h.heat_no END AS heat_no,
       CASE WHEN p.program IS NOT NULL THEN p.bin_no ELSE h.bin_no END AS bin_no
FROM stock_history h
LEFT JOIN patches p ON p.program = h.program
