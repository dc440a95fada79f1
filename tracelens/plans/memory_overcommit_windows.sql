-- Memory cells above the machine's memory at the window start (history as of that time).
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
), e AS (
    SELECT DISTINCT * FROM machine_events WHERE time_us <> 9223372036854775807
), r AS (
    SELECT machine_id, time_us, lead(time_us) OVER w AS next_time,
        last_value(memory IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS memory
    FROM e WINDOW w AS (PARTITION BY machine_id ORDER BY time_us,
                        CASE event_type WHEN 1 THEN 0 WHEN 0 THEN 1 ELSE 2 END, cpus ASC NULLS FIRST)
), h AS (
    SELECT machine_id, time_us AS valid_from_us,
           lead(time_us) OVER (PARTITION BY machine_id ORDER BY time_us) AS valid_to_us, memory
    FROM r WHERE next_time IS NULL OR next_time <> time_us
)
SELECT l.machine_id, l.window_id, l.load, h.memory AS capacity
FROM load l JOIN h ON h.machine_id = l.machine_id AND h.valid_from_us <= l.window_id * 300000000
  AND (h.valid_to_us IS NULL OR h.valid_to_us > l.window_id * 300000000)
WHERE l.resource = 'memory' AND h.memory IS NOT NULL AND l.load > h.memory
