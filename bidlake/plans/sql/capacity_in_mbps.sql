SELECT row_id, minimum_capacity, maximum_capacity, minimum_mbps, maximum_mbps, minimum_mbps > maximum_mbps AS inverted
FROM records
