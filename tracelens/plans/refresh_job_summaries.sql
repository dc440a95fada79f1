-- Job summaries that are new or changed once the valid new shard lines are in the job log.
WITH merged AS (
WITH parsed AS (
WITH l AS (
        SELECT shard, line_no, line, string_split(line, ',') AS p FROM shard_lines WHERE starts_with(shard, 'job_events/')
    ), v AS (
        SELECT * FROM l WHERE line <> '' AND len(p) = 8
          AND (p[1] = '' OR (regexp_full_match(p[1], '-?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL))
          AND p[1] <> ''
          AND (p[2] = '' OR (regexp_full_match(p[2], '-?[0-9]+') AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL))
          AND (p[3] = '' OR (regexp_full_match(p[3], '-?[0-9]+') AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL))
          AND p[3] <> ''
          AND (p[4] = '' OR (regexp_full_match(p[4], '-?[0-9]+') AND TRY_CAST(p[4] AS INTEGER) IS NOT NULL))
          AND p[4] <> ''
          AND (p[6] = '' OR (regexp_full_match(p[6], '-?[0-9]+') AND TRY_CAST(p[6] AS INTEGER) IS NOT NULL))
    )
    SELECT shard, line_no,
           CASE WHEN p[1] <> '' THEN TRY_CAST(p[1] AS BIGINT) END AS time_us,
           CASE WHEN p[2] <> '' THEN TRY_CAST(p[2] AS INTEGER) END AS missing_info,
           CASE WHEN p[3] <> '' THEN TRY_CAST(p[3] AS BIGINT) END AS job_id,
           CASE WHEN p[4] <> '' THEN TRY_CAST(p[4] AS INTEGER) END AS event_type,
           CASE WHEN p[5] <> '' THEN p[5] END AS user_name,
           CASE WHEN p[6] <> '' THEN TRY_CAST(p[6] AS INTEGER) END AS scheduling_class,
           CASE WHEN p[7] <> '' THEN p[7] END AS job_name,
           CASE WHEN p[8] <> '' THEN p[8] END AS logical_job_name
    FROM v
)
SELECT DISTINCT * FROM (
    SELECT time_us, missing_info, job_id, event_type, user_name, scheduling_class, job_name, logical_job_name FROM job_events
    UNION ALL
    SELECT time_us, missing_info, job_id, event_type, user_name, scheduling_class, job_name, logical_job_name FROM parsed
)
), before AS (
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
), after AS (
WITH j AS (
    SELECT job_id,
        min(time_us) FILTER (WHERE event_type = 0) AS submit_us,
        min(time_us) FILTER (WHERE event_type = 1) AS first_schedule_us,
        min(scheduling_class) AS scheduling_class
    FROM merged GROUP BY job_id
), f AS (
    SELECT job_id, max(event_type) AS final_event FROM merged e
    WHERE event_type BETWEEN 2 AND 6
      AND time_us = (SELECT max(time_us) FROM merged x WHERE x.job_id = e.job_id AND x.event_type BETWEEN 2 AND 6)
    GROUP BY job_id
), u AS (
    SELECT job_id, min(user_name) AS user_name FROM merged e
    WHERE user_name IS NOT NULL
      AND time_us = (SELECT min(time_us) FROM merged x WHERE x.job_id = e.job_id AND x.user_name IS NOT NULL)
    GROUP BY job_id
)
SELECT j.job_id, j.submit_us, j.first_schedule_us, f2.end_us, f.final_event, j.scheduling_class, u.user_name,
       CASE WHEN j.first_schedule_us > 0 AND f2.end_us IS NOT NULL AND f2.end_us < 9223372036854775807
            THEN f2.end_us - j.first_schedule_us END AS duration_us
FROM j
LEFT JOIN (SELECT job_id, max(time_us) AS end_us FROM merged WHERE event_type BETWEEN 2 AND 6 GROUP BY job_id) f2
  ON f2.job_id = j.job_id
LEFT JOIN f ON f.job_id = j.job_id
LEFT JOIN u ON u.job_id = j.job_id
)
SELECT a.*, CASE WHEN b.job_id IS NULL THEN 'new' ELSE 'changed' END AS change
FROM after a LEFT JOIN before b ON b.job_id = a.job_id
WHERE b.job_id IS NULL OR a IS DISTINCT FROM b
