WITH counted AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT * EXCLUDE (row_id, published_at, rfp_documents), rfp_documents.url AS "rfp_documents.url" FROM filings)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT
    column_name,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS empty_count,
    coalesce(sum(n) FILTER (value <> trim(value, ' ')), 0)::BIGINT AS padded_count,
    count(value) AS distinct_count,
    max(length(value))::INT AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM counted
GROUP BY column_name
