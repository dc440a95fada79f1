-- Distinct samples and their CPU-seconds per task attempt, each at the latest-starting attempt that covers it.
WITH d AS (SELECT DISTINCT * FROM task_events),
n AS (
    SELECT *, sum(CASE WHEN event_type = 1 THEN 1 ELSE 0 END) OVER (
        PARTITION BY job_id, task_index ORDER BY time_us, event_type, machine_id NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS attempt
    FROM d
), a AS (
    SELECT job_id, task_index, attempt,
        min(time_us) FILTER (WHERE event_type = 1) AS start_us,
        arg_min(machine_id, time_us) FILTER (WHERE event_type = 1) AS machine_id,
        min(time_us) FILTER (WHERE event_type BETWEEN 2 AND 6) AS end_us
    FROM n WHERE attempt > 0 GROUP BY job_id, task_index, attempt
), o AS (
    SELECT n.job_id, n.task_index, n.attempt, min(n.event_type) AS outcome
    FROM n JOIN a ON n.job_id = a.job_id AND n.task_index = a.task_index AND n.attempt = a.attempt AND n.time_us = a.end_us
    WHERE n.event_type BETWEEN 2 AND 6 GROUP BY n.job_id, n.task_index, n.attempt
), att AS (
    SELECT a.*, o.outcome FROM a LEFT JOIN o ON o.job_id = a.job_id AND o.task_index = a.task_index AND o.attempt = a.attempt
), u AS (
    SELECT DISTINCT * FROM task_usage
    WHERE start_us >= 0 AND end_us > start_us AND end_us < 9223372036854775807 AND cpu_rate IS NOT NULL
), m AS (
    SELECT u.*, att.attempt, row_number() OVER (
        PARTITION BY u.start_us, u.end_us, u.job_id, u.task_index, u.machine_id, u.cpu_rate, u.canonical_memory,
            u.assigned_memory, u.unmapped_page_cache, u.total_page_cache, u.max_memory, u.disk_io_time,
            u.local_disk_usage, u.max_cpu_rate, u.max_disk_io_time, u.cycles_per_instruction,
            u.memory_accesses_per_instruction, u.sample_portion, u.aggregation_type, u.sampled_cpu_usage
        ORDER BY att.start_us DESC, att.attempt DESC) AS pick
    FROM u JOIN att ON att.job_id = u.job_id AND att.task_index = u.task_index AND att.machine_id = u.machine_id
       AND att.start_us <= u.start_us AND (att.end_us IS NULL OR att.end_us >= u.end_us)
)
SELECT job_id, task_index, attempt::INT AS attempt, count(*) AS samples,
    sum(cpu_rate * (end_us - start_us) / 1e6) AS cpu_seconds, max(end_us) AS last_end_us
FROM m WHERE pick = 1 GROUP BY job_id, task_index, attempt
