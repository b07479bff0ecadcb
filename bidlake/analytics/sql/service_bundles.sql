WITH RECURSIVE items AS (
    SELECT DISTINCT [application_number] AS basket, service_type FROM live WHERE service_type IS NOT NULL
),
baskets AS (SELECT count(DISTINCT basket) AS n FROM items),
common AS (
    SELECT * FROM items QUALIFY count(*) OVER (PARTITION BY service_type) * 100 >= (SELECT n FROM baskets)
),
subsets AS (
    SELECT basket, [service_type] AS types FROM common
    UNION ALL
    SELECT basket, list_append(types, service_type) FROM subsets JOIN common USING (basket) WHERE service_type > types[-1]
)
SELECT
    array_to_string(types, ' + ') AS bundle, len(types)::INT AS type_count, count(*) AS applications,
    count(*) / (SELECT n FROM baskets) AS support
FROM subsets
WHERE len(types) >= 2
GROUP BY types
HAVING count(*) >= 5 AND count(*) * 100 >= (SELECT n FROM baskets)
