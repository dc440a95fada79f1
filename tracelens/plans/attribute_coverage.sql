-- Machines, distinct values and integer-ness per attribute in the final state.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY machine_id, attribute_name
        ORDER BY time_us DESC, attribute_deleted DESC, attribute_value DESC NULLS LAST) AS rn
    FROM machine_attributes
), s AS (SELECT * FROM r WHERE rn = 1 AND attribute_deleted <> 1)
SELECT attribute_name, count(*) AS machines, count(DISTINCT attribute_value) AS distinct_values,
       coalesce(bool_and(regexp_full_match(attribute_value, '-?[0-9]+')) FILTER (WHERE attribute_value IS NOT NULL), true) AS numeric
FROM s GROUP BY attribute_name
