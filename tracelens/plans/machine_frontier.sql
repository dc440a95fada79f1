-- Machines that are up and that no other machine beats in size and least free capacity.
WITH inventory AS (
    WITH e AS (
        SELECT DISTINCT * FROM machine_events WHERE time_us <> 9223372036854775807
    ), r AS (
        SELECT machine_id, time_us, lead(time_us) OVER w AS next_time,
            last_value(CASE WHEN event_type IN (0, 1) THEN event_type END IGNORE NULLS)
                OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st,
            last_value(cpus IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cpus,
            last_value(memory IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS memory,
            last_value(platform_id IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS platform_id
        FROM e WINDOW w AS (PARTITION BY machine_id ORDER BY time_us,
                            CASE event_type WHEN 1 THEN 0 WHEN 0 THEN 1 ELSE 2 END, cpus ASC NULLS FIRST,
                            memory ASC NULLS FIRST, platform_id ASC NULLS FIRST)
    )
    SELECT machine_id, CASE st WHEN 0 THEN 'up' WHEN 1 THEN 'down' END AS state, cpus, memory, platform_id,
           time_us AS last_event_us
    FROM r WHERE next_time IS NULL
), load AS (
    WITH s AS (
        SELECT machine_id, start_us, end_us, cpu_rate, canonical_memory, local_disk_usage,
               unnest(range(start_us // 300000000, (end_us - 1) // 300000000 + 1)) AS window_id
        FROM task_usage WHERE start_us >= 0 AND end_us > start_us AND end_us < 9223372036854775807
    ), p AS (
        SELECT *, least(end_us, (window_id + 1) * 300000000) - greatest(start_us, window_id * 300000000) AS ov FROM s
    )
    SELECT 'cpu' AS resource, machine_id, window_id, sum(cpu_rate * ov) / 300000000 AS load
    FROM p WHERE cpu_rate IS NOT NULL GROUP BY machine_id, window_id
    UNION ALL
    SELECT 'memory', machine_id, window_id, sum(canonical_memory * ov) / 300000000
    FROM p WHERE canonical_memory IS NOT NULL GROUP BY machine_id, window_id
    UNION ALL
    SELECT 'disk', machine_id, window_id, sum(local_disk_usage * ov) / 300000000
    FROM p WHERE local_disk_usage IS NOT NULL GROUP BY machine_id, window_id
), peak AS (
    SELECT machine_id, max(load) FILTER (WHERE resource = 'cpu') AS cpu, max(load) FILTER (WHERE resource = 'memory') AS memory
    FROM load GROUP BY machine_id
), f AS (
    SELECT i.machine_id, i.cpus, i.memory, i.cpus - coalesce(peak.cpu, 0) AS free_cpus, i.memory - coalesce(peak.memory, 0) AS free_memory
    FROM inventory i LEFT JOIN peak USING (machine_id) WHERE i.state = 'up' AND i.cpus IS NOT NULL AND i.memory IS NOT NULL
)
SELECT * FROM f WHERE NOT EXISTS (
    SELECT 1 FROM f g WHERE g.cpus >= f.cpus AND g.memory >= f.memory AND g.free_cpus >= f.free_cpus AND g.free_memory >= f.free_memory
    AND (g.cpus > f.cpus OR g.memory > f.memory OR g.free_cpus > f.free_cpus OR g.free_memory > f.free_memory)
)
