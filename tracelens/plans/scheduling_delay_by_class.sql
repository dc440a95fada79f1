-- Delay from each in-trace submission to the scheduling that served it, per smallest class.
WITH d AS (SELECT DISTINCT * FROM task_events),
n AS (
    SELECT *, sum(CASE WHEN event_type = 0 THEN 1 ELSE 0 END) OVER (
        PARTITION BY job_id, task_index ORDER BY time_us, event_type, machine_id NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k
    FROM d
), s AS (
    SELECT job_id, task_index, k,
        min(time_us) FILTER (WHERE event_type = 0) AS submit_us,
        min(time_us) FILTER (WHERE event_type = 1) AS schedule_us
    FROM n WHERE k > 0 GROUP BY job_id, task_index, k
), c AS (
    SELECT job_id, task_index, min(scheduling_class) AS scheduling_class FROM task_events GROUP BY job_id, task_index
), x AS (
    SELECT c.scheduling_class, (s.schedule_us - s.submit_us) / 1e6 AS delay_s
    FROM s JOIN c ON s.job_id = c.job_id AND s.task_index = c.task_index
    WHERE s.submit_us > 0 AND s.submit_us < 9223372036854775807 AND c.scheduling_class IS NOT NULL
)
SELECT scheduling_class, count(*) AS submissions, count(*) FILTER (WHERE delay_s IS NULL) AS unscheduled,
       avg(delay_s) AS mean_delay_s, quantile_cont(delay_s, 0.5) AS median_delay_s,
       quantile_cont(delay_s, 0.9) AS p90_delay_s
FROM x GROUP BY scheduling_class
