-- Rows, distinct rows and repeats per trace log.
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeated FROM (
SELECT 'machine_events' AS table_name, (SELECT count(*) FROM machine_events) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM machine_events)) AS distinct_rows
UNION ALL SELECT 'machine_attributes', (SELECT count(*) FROM machine_attributes),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM machine_attributes))
UNION ALL SELECT 'job_events', (SELECT count(*) FROM job_events), (SELECT count(*) FROM (SELECT DISTINCT * FROM job_events))
UNION ALL SELECT 'task_events', (SELECT count(*) FROM task_events), (SELECT count(*) FROM (SELECT DISTINCT * FROM task_events))
UNION ALL SELECT 'task_constraints', (SELECT count(*) FROM task_constraints),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM task_constraints))
UNION ALL SELECT 'task_usage', (SELECT count(*) FROM task_usage), (SELECT count(*) FROM (SELECT DISTINCT * FROM task_usage))
)
