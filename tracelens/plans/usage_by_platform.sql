-- Usage counters per machine platform of the current inventory.
WITH e AS (
    SELECT DISTINCT * FROM machine_events WHERE time_us <> 9223372036854775807
), r AS (
    SELECT machine_id, time_us,
        last_value(platform_id IGNORE NULLS) OVER (PARTITION BY machine_id ORDER BY time_us,
            CASE event_type WHEN 1 THEN 0 WHEN 0 THEN 1 ELSE 2 END, cpus ASC NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS platform_id
    FROM e
), inv AS (SELECT DISTINCT machine_id, platform_id FROM r)
SELECT i.platform_id, count(DISTINCT u.machine_id) AS machines, count(*) AS samples,
       avg(u.cpu_rate) AS mean_cpu_rate, avg(u.cycles_per_instruction) AS mean_cpi,
       avg(u.memory_accesses_per_instruction) AS mean_mai
FROM task_usage u LEFT JOIN inv i ON i.machine_id = u.machine_id
GROUP BY i.platform_id
