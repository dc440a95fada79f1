-- Task index values, pooled over all jobs, by smallest class.
SELECT scheduling_class, count(*) AS task_indexes
FROM (SELECT task_index, min(scheduling_class) AS scheduling_class FROM task_events
      WHERE scheduling_class IS NOT NULL GROUP BY task_index)
GROUP BY scheduling_class
