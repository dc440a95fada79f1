-- Finished tasks that ran over 1.5 times as long as the median of their job's tasks.
WITH d AS (SELECT DISTINCT * FROM task_events),
n AS (
    SELECT *, sum(CASE WHEN event_type = 1 THEN 1 ELSE 0 END) OVER (
        PARTITION BY job_id, task_index ORDER BY time_us, event_type, machine_id NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS attempt
    FROM d
), att AS (
    SELECT job_id, task_index, attempt,
        min(time_us) FILTER (WHERE event_type = 1) AS start_us,
        arg_min(machine_id, time_us) FILTER (WHERE event_type = 1) AS machine_id,
        min(time_us) FILTER (WHERE event_type BETWEEN 2 AND 6) AS end_us,
        arg_min(event_type, time_us::HUGEINT * 10 + event_type) FILTER (WHERE event_type BETWEEN 2 AND 6) AS outcome
    FROM n WHERE attempt > 0 GROUP BY job_id, task_index, attempt
), r AS (
    SELECT job_id, task_index, machine_id, end_us, end_us - start_us AS run_us FROM att
    WHERE outcome = 4 AND start_us > 0 AND end_us < 9223372036854775807
    QUALIFY row_number() OVER (PARTITION BY job_id, task_index ORDER BY attempt DESC) = 1
), m AS (
    SELECT job_id, quantile_cont(run_us, 0.5) AS typical_us FROM r GROUP BY job_id
), s AS (SELECT r.*, typical_us, run_us > 1.5 * typical_us AS slow FROM r JOIN m USING (job_id)),
o AS (SELECT job_id, max(end_us) AS others FROM s WHERE NOT slow GROUP BY job_id)
SELECT job_id, task_index, machine_id, run_us / 1e6 AS run_s, typical_us / 1e6 AS typical_s,
    greatest(end_us - others, 0) / 1e6 AS delay_s
FROM s JOIN o USING (job_id) WHERE slow
