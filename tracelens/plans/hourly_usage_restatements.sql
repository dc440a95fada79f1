-- Hourly CPU-seconds per machine as published one hour later, and with late samples.
WITH s AS (
    SELECT start_us, end_us, job_id, task_index, machine_id, cpu_rate, min(delivered_us) AS delivered_us,
        start_us // 3600000000 AS hour, cpu_rate * (end_us - start_us) / 1e6 AS cpu_seconds
    FROM usage_deliveries
    WHERE cpu_rate IS NOT NULL AND start_us >= 0 AND start_us < end_us AND end_us < 9223372036854775807
    GROUP BY start_us, end_us, job_id, task_index, machine_id, cpu_rate
)
SELECT machine_id, hour,
    coalesce(sum(cpu_seconds) FILTER (WHERE delivered_us <= (hour + 2) * 3600000000), 0) AS published_cpu_seconds,
    sum(cpu_seconds) AS cpu_seconds,
    count(*) FILTER (WHERE delivered_us > (hour + 2) * 3600000000) AS late_samples
FROM s GROUP BY machine_id, hour
