WITH tried AS (
    SELECT *, if(isfinite(any_number), any_number, NULL) AS number
    FROM (
        SELECT *, try_cast(
            regexp_extract(value, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1) AS DOUBLE
        ) AS any_number
        FROM raw_cells
    )
)
SELECT dataset, column_name, count(*) AS row_count, count(*) - count(value) AS "nulls",
    count(*) FILTER (trim(value, ' ') IN ('', '?')) AS sentinels, count(DISTINCT value) AS distinct_values,
    count(number) AS numeric_values, count(*) FILTER (number < 0) AS negative_values,
    min(number) AS min_value, max(number) AS max_value
FROM tried
GROUP BY ALL
