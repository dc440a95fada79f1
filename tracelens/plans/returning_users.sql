-- Users who submitted jobs on both of any two days.
WITH u AS (
    SELECT DISTINCT time_us // 86400000000 AS day, user_name FROM job_events
    WHERE event_type = 0 AND user_name IS NOT NULL AND time_us > 0 AND time_us < 9223372036854775807
), d AS (SELECT DISTINCT day FROM u)
SELECT a.day AS first_day, b.day AS second_day,
    (SELECT count(*) FROM u x JOIN u y USING (user_name) WHERE x.day = a.day AND y.day = b.day)::DOUBLE AS users
FROM d a JOIN d b ON a.day < b.day
