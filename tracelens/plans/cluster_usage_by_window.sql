-- Cluster-wide load per resource and running tasks per window.
WITH s AS (
    SELECT machine_id, start_us, end_us, cpu_rate, canonical_memory, local_disk_usage,
           unnest(range(start_us // 300000000, (end_us - 1) // 300000000 + 1)) AS window_id
    FROM task_usage WHERE start_us >= 0 AND end_us > start_us AND end_us < 9223372036854775807
), p AS (
    SELECT *, least(end_us, (window_id + 1) * 300000000) - greatest(start_us, window_id * 300000000) AS ov FROM s
), load AS (
    SELECT 'cpu' AS resource, machine_id, window_id, sum(cpu_rate * ov) / 300000000 AS load
    FROM p WHERE cpu_rate IS NOT NULL GROUP BY machine_id, window_id
    UNION ALL
    SELECT 'memory', machine_id, window_id, sum(canonical_memory * ov) / 300000000
    FROM p WHERE canonical_memory IS NOT NULL GROUP BY machine_id, window_id
    UNION ALL
    SELECT 'disk', machine_id, window_id, sum(local_disk_usage * ov) / 300000000
    FROM p WHERE local_disk_usage IS NOT NULL GROUP BY machine_id, window_id
), tot AS (
    SELECT window_id,
        coalesce(sum(load) FILTER (WHERE resource = 'cpu'), 0) AS cpu_load,
        coalesce(sum(load) FILTER (WHERE resource = 'memory'), 0) AS memory_load,
        coalesce(sum(load) FILTER (WHERE resource = 'disk'), 0) AS disk_load
    FROM load GROUP BY window_id
), tk AS (
    SELECT w AS window_id, count(DISTINCT (job_id, task_index)) AS tasks FROM (
        SELECT job_id, task_index, unnest(range(start_us // 300000000, (end_us - 1) // 300000000 + 1)) AS w
        FROM task_usage WHERE start_us >= 0 AND end_us > start_us AND end_us < 9223372036854775807)
    GROUP BY w
)
SELECT tot.window_id, cpu_load, memory_load, disk_load, coalesce(tk.tasks, 0) AS tasks
FROM tot LEFT JOIN tk ON tk.window_id = tot.window_id
