SELECT
    row_id, application_number, service_type, whole_quantity AS quantity, median_quantity,
    median(distance) OVER (PARTITION BY service_type) AS median_deviation
FROM (
    SELECT
        *,
        median(whole_quantity::DOUBLE) OVER (PARTITION BY service_type) AS median_quantity,
        abs(whole_quantity - median_quantity) AS distance
    FROM records WHERE whole_quantity IS NOT NULL
)
QUALIFY distance > 10 * greatest(median_deviation, 1)
