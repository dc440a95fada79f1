-- Brute force: every distinct constraint row against every candidate machine's state at its time.
WITH cand AS (SELECT DISTINCT machine_id FROM machine_events),
c AS (SELECT DISTINCT * FROM task_constraints),
r AS (
    SELECT c.time_us, c.job_id, c.task_index, c.comparison_operator, c.attribute_name, c.attribute_value,
           a.machine_id, a.attribute_deleted, a.attribute_value AS have,
           row_number() OVER (PARTITION BY c.time_us, c.job_id, c.task_index, c.comparison_operator, c.attribute_name,
                                           c.attribute_value, a.machine_id
                              ORDER BY a.time_us DESC, a.attribute_deleted DESC, a.attribute_value DESC NULLS LAST) AS rn
    FROM c JOIN machine_attributes a ON a.attribute_name = c.attribute_name AND a.time_us <= c.time_us
    WHERE a.machine_id IN (SELECT machine_id FROM cand)
), s AS (SELECT * FROM r WHERE rn = 1 AND attribute_deleted <> 1),
p AS (
    SELECT c.*, m.machine_id, s.have, s.machine_id IS NOT NULL AS present
    FROM c CROSS JOIN cand m
    LEFT JOIN s ON s.time_us = c.time_us AND s.job_id = c.job_id AND s.task_index = c.task_index
        AND s.comparison_operator = c.comparison_operator AND s.attribute_name = c.attribute_name
        AND s.attribute_value IS NOT DISTINCT FROM c.attribute_value AND s.machine_id = m.machine_id
)
SELECT time_us, job_id, task_index, comparison_operator, attribute_name, attribute_value,
    count(*) FILTER (WHERE CASE comparison_operator
        WHEN 0 THEN CASE WHEN attribute_value IS NULL THEN NOT present ELSE present AND have IS NOT DISTINCT FROM attribute_value END
        WHEN 1 THEN CASE WHEN attribute_value IS NULL THEN present ELSE NOT present OR have IS DISTINCT FROM attribute_value END
        WHEN 2 THEN present AND regexp_full_match(have, '-?[0-9]+') AND regexp_full_match(attribute_value, '-?[0-9]+')
                    AND CAST(have AS HUGEINT) < CAST(attribute_value AS HUGEINT)
        WHEN 3 THEN present AND regexp_full_match(have, '-?[0-9]+') AND regexp_full_match(attribute_value, '-?[0-9]+')
                    AND CAST(have AS HUGEINT) > CAST(attribute_value AS HUGEINT)
        END) AS machines
FROM p GROUP BY time_us, job_id, task_index, comparison_operator, attribute_name, attribute_value
