-- Pairs of attempts of different tasks of a restricted job overlapping on one machine.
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
        coalesce(min(time_us) FILTER (WHERE event_type BETWEEN 2 AND 6), 9223372036854775807) AS end_us
    FROM n WHERE attempt > 0 GROUP BY job_id, task_index, attempt
), r AS (
    SELECT * FROM a WHERE machine_id IS NOT NULL
      AND job_id IN (SELECT job_id FROM task_events WHERE different_machines = 1)
), v AS (
    SELECT x.job_id, x.machine_id, x.task_index AS t1, y.task_index AS t2
    FROM r x JOIN r y ON x.job_id = y.job_id AND x.machine_id = y.machine_id AND x.task_index <> y.task_index
    WHERE least(x.end_us, y.end_us) - greatest(x.start_us, y.start_us) > 0
)
SELECT job_id, machine_id, count(DISTINCT t1) AS tasks FROM v GROUP BY job_id, machine_id
