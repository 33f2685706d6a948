SELECT DISTINCT arc_id, upper(trim(part_name)) AS part_name, wo, qty, trans_type, arc_ts, loaded_at
FROM burn_archive
