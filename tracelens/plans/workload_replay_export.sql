-- Jobs submitted within the trace, numbered and timed as in the standard workload format.
WITH j AS (
    SELECT job_id,
        min(time_us) FILTER (WHERE event_type = 0) AS submit_us,
        min(time_us) FILTER (WHERE event_type = 1) AS schedule_us,
        min(scheduling_class) AS class,
        max({'t': time_us, 'e': event_type}) FILTER (WHERE event_type BETWEEN 2 AND 6) AS final,
        (min({'t': time_us, 'v': user_name}) FILTER (WHERE user_name IS NOT NULL)).v AS user_name,
        (min({'t': time_us, 'v': logical_job_name}) FILTER (WHERE logical_job_name IS NOT NULL)).v AS program
    FROM job_events GROUP BY job_id
), n AS (
    SELECT *, row_number() OVER (ORDER BY submit_us, job_id) AS job_number, min(submit_us) OVER () AS began
    FROM j WHERE submit_us > 0 AND submit_us < 9223372036854775807
), us AS (
    SELECT user_name, row_number() OVER (ORDER BY min(job_number)) AS number FROM n WHERE user_name IS NOT NULL GROUP BY user_name
), ps AS (
    SELECT program, row_number() OVER (ORDER BY min(job_number)) AS number FROM n WHERE program IS NOT NULL GROUP BY program
), ts AS (SELECT job_id, count(DISTINCT task_index) AS tasks FROM task_events GROUP BY job_id)
SELECT n.job_number, n.job_id, (n.submit_us - n.began) // 1000000 AS submit_s,
    CASE WHEN n.schedule_us >= n.submit_us AND n.schedule_us < 9223372036854775807
         THEN (n.schedule_us - n.submit_us) // 1000000 ELSE -1 END AS wait_s,
    CASE WHEN n.schedule_us > 0 AND n.final.t >= n.schedule_us AND n.final.t < 9223372036854775807
         THEN (n.final.t - n.schedule_us) // 1000000 ELSE -1 END AS run_s,
    coalesce(ts.tasks, -1) AS tasks,
    CASE WHEN n.final.e = 4 THEN 1 WHEN n.final.e = 5 THEN 5 WHEN n.final.e IN (2, 3, 6) THEN 0 ELSE -1 END AS status,
    coalesce(us.number, -1) AS user_number, coalesce(ps.number, -1) AS program_number, coalesce(n.class, -1) AS queue
FROM n
LEFT JOIN us ON us.user_name = n.user_name
LEFT JOIN ps ON ps.program = n.program
LEFT JOIN ts ON ts.job_id = n.job_id
