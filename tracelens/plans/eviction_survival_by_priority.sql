-- Kaplan-Meier estimate of run time until eviction, per smallest task priority.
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
), p AS (
    SELECT job_id, task_index, min(priority) AS priority FROM task_events GROUP BY job_id, task_index
), h AS (
    SELECT max(time_us) AS horizon FROM task_events WHERE time_us < 9223372036854775807
), r AS (
    SELECT priority, CASE WHEN end_us < 9223372036854775807 THEN end_us ELSE horizon END - start_us AS run_us,
        coalesce(outcome = 2 AND end_us < 9223372036854775807, false) AS evicted
    FROM att JOIN p USING (job_id, task_index), h WHERE start_us > 0 AND start_us < 9223372036854775807
), t AS (
    SELECT priority, run_us, count(*) AS n, count(*) FILTER (WHERE evicted) AS evicted FROM r GROUP BY priority, run_us
), k AS (
    SELECT priority, run_us, evicted, sum(n) OVER (PARTITION BY priority ORDER BY run_us DESC) AS at_risk FROM t
), q AS (SELECT * FROM k WHERE evicted > 0)
SELECT a.priority, a.run_us, a.at_risk::BIGINT AS at_risk, a.evicted, product(1 - b.evicted / b.at_risk) AS survival
FROM q a JOIN q b ON b.priority = a.priority AND b.run_us <= a.run_us GROUP BY ALL
