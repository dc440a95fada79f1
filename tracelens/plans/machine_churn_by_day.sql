-- Machines added, removed and updated per day.
WITH e AS (SELECT DISTINCT * FROM machine_events WHERE time_us > 0 AND time_us < 9223372036854775807)
SELECT CAST(time_us // 86400000000 AS BIGINT) AS day,
       count(*) FILTER (WHERE event_type = 0) AS adds,
       count(*) FILTER (WHERE event_type = 1) AS removes,
       count(*) FILTER (WHERE event_type = 2) AS updates,
       count(DISTINCT machine_id) AS machines
FROM e GROUP BY 1
