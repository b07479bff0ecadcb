SELECT
    funding_year, service_type, count(*) AS requests,
    quantile_cont(minimum_mbps, 0.25) AS p25_mbps,
    quantile_cont(minimum_mbps, 0.5) AS p50_mbps,
    quantile_cont(minimum_mbps, 0.9) AS p90_mbps
FROM live
WHERE minimum_mbps IS NOT NULL
GROUP BY funding_year, service_type
