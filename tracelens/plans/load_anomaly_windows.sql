-- CPU cells more than three standard deviations above the machine's mean load.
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
), z AS (
    SELECT machine_id, window_id, load,
           avg(load) OVER (PARTITION BY machine_id) AS mu, stddev_pop(load) OVER (PARTITION BY machine_id) AS sd
    FROM load WHERE resource = 'cpu'
)
SELECT machine_id, window_id, load, (load - mu) / sd AS z FROM z WHERE sd > 0 AND (load - mu) / sd > 3
