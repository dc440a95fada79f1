-- Jobs by final state and power-of-two bucket of whole seconds of run time.
WITH j AS (
    SELECT job_id, min(time_us) FILTER (WHERE event_type = 1) AS first_schedule_us,
           max(time_us) FILTER (WHERE event_type BETWEEN 2 AND 6) AS end_us
    FROM job_events GROUP BY job_id
), f AS (
    SELECT j.job_id, j.end_us - j.first_schedule_us AS duration_us,
        (SELECT max(event_type) FROM job_events e WHERE e.job_id = j.job_id AND e.time_us = j.end_us
           AND e.event_type BETWEEN 2 AND 6) AS final_event
    FROM j WHERE j.first_schedule_us > 0 AND j.end_us IS NOT NULL AND j.end_us < 9223372036854775807
), b AS (
    SELECT final_event, duration_us, CAST(floor(duration_us / 1000000) AS BIGINT) AS s FROM f
)
SELECT final_event, CAST(CASE WHEN s = 0 THEN 0 ELSE length(bin(s)) END AS INTEGER) AS bucket,
       count(*) AS jobs, sum(duration_us / 1e6) AS total_s
FROM b GROUP BY 1, 2
