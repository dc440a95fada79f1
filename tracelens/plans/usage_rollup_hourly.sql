-- Hourly per-machine rollup of distinct in-trace samples.
WITH u AS (
    SELECT DISTINCT * FROM task_usage WHERE start_us >= 0 AND end_us > start_us AND end_us < 9223372036854775807
)
SELECT machine_id, start_us // 3600000000 AS hour, count(*) AS samples,
       count(DISTINCT (job_id, task_index)) AS tasks,
       sum(cpu_rate * (end_us - start_us) / 1e6) AS cpu_seconds,
       sum(canonical_memory * (end_us - start_us) / 1e6) AS memory_seconds,
       max(max_cpu_rate) AS peak_cpu
FROM u GROUP BY machine_id, hour
