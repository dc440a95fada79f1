-- Machines by their smallest non-null CPU capacity.
SELECT cpus, count(*) AS machines
FROM (SELECT machine_id, min(cpus) AS cpus FROM machine_events WHERE cpus IS NOT NULL GROUP BY machine_id)
GROUP BY cpus
