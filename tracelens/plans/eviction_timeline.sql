-- Every eviction row.
SELECT time_us, machine_id, job_id, task_index FROM task_events WHERE event_type = 2
