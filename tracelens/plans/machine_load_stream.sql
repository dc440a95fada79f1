-- CPU load per machine and 300-second window, over the whole table.
WITH s AS (
    SELECT machine_id, start_us, end_us, cpu_rate,
           unnest(range(start_us // 300000000, (end_us - 1) // 300000000 + 1)) AS window_id
    FROM task_usage WHERE start_us >= 0 AND end_us > start_us AND end_us < 9223372036854775807 AND cpu_rate IS NOT NULL
)
SELECT machine_id, window_id,
       sum(cpu_rate * (least(end_us, (window_id + 1) * 300000000) - greatest(start_us, window_id * 300000000))) / 300000000 AS load
FROM s GROUP BY machine_id, window_id
