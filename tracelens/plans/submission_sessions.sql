-- Each user's submissions, split where more than half an hour lies between two.
WITH s AS (
    SELECT DISTINCT user_name, time_us, job_id FROM job_events
    WHERE event_type = 0 AND user_name IS NOT NULL AND time_us > 0 AND time_us < 9223372036854775807
), b AS (
    SELECT *, time_us - lag(time_us) OVER (PARTITION BY user_name ORDER BY time_us) > 1800000000 AS starts FROM s
), n AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY user_name ORDER BY time_us) AS session FROM b
)
SELECT user_name, min(time_us) AS start_us, max(time_us) AS end_us, count(DISTINCT job_id) AS jobs
FROM n GROUP BY user_name, session
