-- CPU-seconds and tasks by class, priority and platform, with all subtotals.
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
), t AS (
    SELECT job_id, task_index, min(scheduling_class) AS scheduling_class, min(priority) AS priority
    FROM task_events GROUP BY job_id, task_index
), u AS (
    SELECT DISTINCT * FROM task_usage
    WHERE start_us >= 0 AND end_us > start_us AND end_us < 9223372036854775807 AND cpu_rate IS NOT NULL
)
SELECT grouping(t.scheduling_class, t.priority, i.platform_id)::INT AS level, t.scheduling_class, t.priority, i.platform_id,
    count(DISTINCT (u.job_id, u.task_index)) AS tasks, sum(u.cpu_rate * (u.end_us - u.start_us) / 1e6) AS cpu_seconds
FROM u LEFT JOIN t ON t.job_id = u.job_id AND t.task_index = u.task_index LEFT JOIN inventory i ON i.machine_id = u.machine_id
GROUP BY CUBE (t.scheduling_class, t.priority, i.platform_id) HAVING count(*) > 0
