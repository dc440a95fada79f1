-- Distinct usage samples with their job's names, and their requests and machine as of their start.
WITH s AS (
    SELECT row_number() OVER () AS n, * FROM (
        SELECT DISTINCT * FROM task_usage WHERE start_us >= 0 AND start_us < end_us AND end_us < 9223372036854775807)
), u AS (
    SELECT job_id, min({'t': time_us, 'v': user_name}).v AS user_name FROM job_events WHERE user_name IS NOT NULL GROUP BY job_id
), l AS (
    SELECT job_id, min({'t': time_us, 'v': logical_job_name}).v AS logical_job_name
    FROM job_events WHERE logical_job_name IS NOT NULL GROUP BY job_id
), r AS (
    SELECT s.n,
        max({'t': e.time_us, 'v': e.priority}) FILTER (WHERE e.priority IS NOT NULL) AS priority,
        max({'t': e.time_us, 'v': e.cpu_request}) FILTER (WHERE e.cpu_request IS NOT NULL) AS cpu_request,
        max({'t': e.time_us, 'v': e.memory_request}) FILTER (WHERE e.memory_request IS NOT NULL) AS memory_request
    FROM s JOIN task_events e ON e.job_id = s.job_id AND e.task_index = s.task_index AND e.time_us <= s.start_us
    GROUP BY s.n
), e AS (
    SELECT DISTINCT * FROM machine_events WHERE time_us <> 9223372036854775807
), f AS (
    SELECT machine_id, time_us, lead(time_us) OVER w AS next_time,
        last_value(cpus IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cpus,
        last_value(memory IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS memory,
        last_value(platform_id IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS platform_id
    FROM e WINDOW w AS (PARTITION BY machine_id ORDER BY time_us,
                        CASE event_type WHEN 1 THEN 0 WHEN 0 THEN 1 ELSE 2 END, cpus ASC NULLS FIRST,
                        memory ASC NULLS FIRST, platform_id ASC NULLS FIRST)
), h AS (SELECT * FROM f WHERE next_time IS NULL OR next_time <> time_us)
SELECT s.start_us, s.end_us, s.job_id, s.task_index, s.machine_id, s.cpu_rate, s.canonical_memory,
       u.user_name, l.logical_job_name, r.priority.v, r.cpu_request.v, r.memory_request.v,
       h.platform_id, h.cpus, h.memory
FROM s
LEFT JOIN u ON u.job_id = s.job_id
LEFT JOIN l ON l.job_id = s.job_id
LEFT JOIN r ON r.n = s.n
LEFT JOIN h ON h.machine_id = s.machine_id AND h.time_us <= s.start_us AND (h.next_time IS NULL OR h.next_time > s.start_us)
