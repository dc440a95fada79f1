-- Distinct rows of the job log and the valid new shard lines.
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
