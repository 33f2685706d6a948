SELECT part_name, program, count(*) AS rows
FROM in_process WHERE program NOT IN (SELECT program FROM nest_programs)
GROUP BY part_name, program
