-- Each job's newest event and its number of distinct rows.
WITH d AS (SELECT DISTINCT * FROM job_events),
r AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY time_us DESC, event_type DESC) AS rn,
             count(*) OVER (PARTITION BY job_id) AS events FROM d)
SELECT job_id, event_type, time_us, events FROM r WHERE rn = 1
