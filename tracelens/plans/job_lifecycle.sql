-- One summary row per job.
WITH j AS (
    SELECT job_id,
        min(time_us) FILTER (WHERE event_type = 0) AS submit_us,
        min(time_us) FILTER (WHERE event_type = 1) AS first_schedule_us,
        min(scheduling_class) AS scheduling_class
    FROM job_events GROUP BY job_id
), f AS (
    SELECT job_id, max(event_type) AS final_event FROM job_events e
    WHERE event_type BETWEEN 2 AND 6
      AND time_us = (SELECT max(time_us) FROM job_events x WHERE x.job_id = e.job_id AND x.event_type BETWEEN 2 AND 6)
    GROUP BY job_id
), u AS (
    SELECT job_id, min(user_name) AS user_name FROM job_events e
    WHERE user_name IS NOT NULL
      AND time_us = (SELECT min(time_us) FROM job_events x WHERE x.job_id = e.job_id AND x.user_name IS NOT NULL)
    GROUP BY job_id
)
SELECT j.job_id, j.submit_us, j.first_schedule_us, f2.end_us, f.final_event, j.scheduling_class, u.user_name,
       CASE WHEN j.first_schedule_us > 0 AND f2.end_us IS NOT NULL AND f2.end_us < 9223372036854775807
            THEN f2.end_us - j.first_schedule_us END AS duration_us
FROM j
LEFT JOIN (SELECT job_id, max(time_us) AS end_us FROM job_events WHERE event_type BETWEEN 2 AND 6 GROUP BY job_id) f2
  ON f2.job_id = j.job_id
LEFT JOIN f ON f.job_id = j.job_id
LEFT JOIN u ON u.job_id = j.job_id
