SELECT
    window_start,
    count(*) AS requests,
    count(*) FILTER (status IS DISTINCT FROM 200) AS failures,
    count(*) - count(status) AS timeouts,
    count(*) FILTER (attempt > 1) AS retries,
    max(elapsed_ms) AS max_elapsed_ms,
    failures / requests AS failure_rate
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, requested_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM (SELECT DISTINCT * EXCLUDE body FROM feed_pages)
)
GROUP BY window_start
