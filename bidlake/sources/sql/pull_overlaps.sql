SELECT
    pull_id, sum(times)::BIGINT AS records, count(*) AS distinct_records,
    count(*) FILTER (pages > 1) AS overlapping_records
FROM (
    SELECT pull_id, count(*) AS times, count(DISTINCT page) AS pages
    FROM (
        SELECT p.pull_id, p.page, unnest(json_extract(p.body, '$[*]')) AS record
        FROM stop_pages s
        JOIN read_pages last ON last.pull_id = s.pull_id AND last.page = s.stop_page
        JOIN read_pages p ON p.pull_id = s.pull_id AND p.page BETWEEN 1 AND s.stop_page - 1
    )
    GROUP BY pull_id, record
)
GROUP BY pull_id
