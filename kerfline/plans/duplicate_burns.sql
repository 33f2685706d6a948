SELECT arc_id, any_value(part_name) AS part_name, any_value(qty) AS qty, any_value(arc_ts) AS arc_ts,
       count(*) AS copies
FROM burn_archive GROUP BY arc_id HAVING count(*) > 1
