SELECT arc_id, part_name, wo, qty, trans_type, arc_ts, loaded_at
FROM burn_archive
WHERE arc_ts < TIMESTAMP '2026-07-01 04:30:00'
