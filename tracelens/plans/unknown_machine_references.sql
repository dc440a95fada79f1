-- Machine IDs referenced by task events or samples but absent from the machine log.
SELECT 'task_events' AS source, machine_id, count(*) AS rows FROM task_events
WHERE machine_id IS NOT NULL AND machine_id NOT IN (SELECT machine_id FROM machine_events) GROUP BY machine_id
UNION ALL
SELECT 'task_usage', machine_id, count(*) FROM task_usage
WHERE machine_id NOT IN (SELECT machine_id FROM machine_events) GROUP BY machine_id
