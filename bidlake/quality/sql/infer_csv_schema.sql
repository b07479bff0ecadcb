WITH classified AS (
    SELECT
        column_name,
        CASE
            WHEN coalesce(cell, '') = '' THEN 'null'
            WHEN regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS INT) IS NOT NULL THEN 'int'
            WHEN regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL THEN 'bigint'
            WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'double'
            WHEN regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
                AND try_cast(cell AS TIMESTAMP) IS NOT NULL AND cell >= '0001' AND cell[12:13] <> '24' THEN 'timestamp'
            ELSE 'string'
        END AS class
    FROM (SELECT * EXCLUDE line_id FROM export_rows) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name,
    CASE
        WHEN bool_and(class = 'null') THEN 'string'
        WHEN bool_and(class IN ('null', 'int')) THEN 'int'
        WHEN bool_and(class IN ('null', 'int', 'bigint')) THEN 'bigint'
        WHEN bool_and(class IN ('null', 'int', 'bigint', 'double')) THEN 'double'
        WHEN bool_and(class IN ('null', 'timestamp')) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(*) FILTER (class = 'null') AS null_cells,
    count(*) FILTER (class = 'int') AS int_cells,
    count(*) FILTER (class = 'bigint') AS bigint_cells,
    count(*) FILTER (class = 'double') AS double_cells,
    count(*) FILTER (class = 'timestamp') AS timestamp_cells,
    count(*) FILTER (class = 'string') AS string_cells
FROM classified
GROUP BY column_name
