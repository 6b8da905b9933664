-- The profile of whichever table is named profiled.
SELECT column_name, missing_values,
    (SELECT count(*) FROM profiled) AS row_count,
    (count(*) OVER ())::INT AS column_count,
    (SELECT count(*) - count(DISTINCT profiled) FROM profiled) AS duplicate_rows
FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM profiled) ON COLUMNS(*) INTO NAME column_name VALUE missing_values
)
