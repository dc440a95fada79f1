-- CPU load against each machine's largest recorded capacity.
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
), cap AS (
    SELECT machine_id, max(cpus) AS capacity FROM machine_events GROUP BY machine_id HAVING max(cpus) IS NOT NULL
)
SELECT l.machine_id, count(*) AS cells, avg(load) AS mean_load, any_value(capacity) AS capacity,
       avg(load) / nullif(any_value(capacity), 0) AS utilization,
       count(*) FILTER (WHERE load > capacity) AS overloaded_cells
FROM load l JOIN cap ON cap.machine_id = l.machine_id
WHERE resource = 'cpu' GROUP BY l.machine_id
