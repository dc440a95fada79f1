-- Attribute values at the end of the log, deletions applied.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY machine_id, attribute_name
        ORDER BY time_us DESC, attribute_deleted DESC, attribute_value DESC NULLS LAST) AS rn
    FROM machine_attributes
)
SELECT machine_id, attribute_name, attribute_value, time_us AS set_us FROM r WHERE rn = 1 AND attribute_deleted <> 1
