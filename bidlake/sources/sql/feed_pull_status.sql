SELECT
    s.pull_id,
    CASE
        WHEN EXISTS (FROM read_pages p WHERE p.pull_id = s.pull_id AND p.page = s.stop_page)
            THEN CASE WHEN s.stop_page = 1 THEN 'empty' ELSE 'complete' END
        WHEN EXISTS (FROM feed_pages f WHERE f.pull_id = s.pull_id AND f.page = s.stop_page AND f.attempt = 3)
            THEN 'failed'
        ELSE 'stopped'
    END AS outcome,
    s.stop_page,
    coalesce(sum(r.size), 0)::BIGINT AS records,
    count(*) FILTER (r.attempt > 1) AS retried_pages
FROM stop_pages s
LEFT JOIN read_pages r ON r.pull_id = s.pull_id AND r.page BETWEEN 1 AND s.stop_page - 1
GROUP BY s.pull_id, s.stop_page
