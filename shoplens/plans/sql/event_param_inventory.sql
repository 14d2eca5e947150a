-- Per event parameter key: rows having it, rows repeating it, value types carried.
WITH rows AS (SELECT row_number() OVER () AS rid, event_params FROM ga_events),
entries AS (SELECT rid, unnest(event_params) AS p FROM rows),
per_row AS (SELECT p.key AS param_key, rid, count(*) AS n FROM entries GROUP BY 1, 2),
keys AS (SELECT param_key, count(*) AS rows_with_key, count(*) FILTER (WHERE n > 1) AS rows_repeating_key
         FROM per_row GROUP BY 1),
types AS (
    SELECT p.key AS param_key,
           count(p.value.string_value) AS string_values, count(p.value.int_value) AS int_values,
           count(p.value.float_value) AS float_values, count(p.value.double_value) AS double_values,
           count(*) FILTER (WHERE p.value IS NULL OR (p.value.string_value IS NULL AND p.value.int_value IS NULL
                                 AND p.value.float_value IS NULL AND p.value.double_value IS NULL)) AS empty_values
    FROM entries GROUP BY 1
)
SELECT k.param_key, CAST(rows_with_key AS BIGINT) AS rows_with_key,
       CAST(rows_repeating_key AS BIGINT) AS rows_repeating_key,
       CAST(string_values AS BIGINT) AS string_values, CAST(int_values AS BIGINT) AS int_values,
       CAST(float_values AS BIGINT) AS float_values, CAST(double_values AS BIGINT) AS double_values,
       CAST(empty_values AS BIGINT) AS empty_values
FROM keys k JOIN types t ON k.param_key IS NOT DISTINCT FROM t.param_key
