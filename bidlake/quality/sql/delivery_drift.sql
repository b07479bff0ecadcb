WITH shapes AS (
    SELECT
        source, batch_no, column_name,
        regexp_replace(regexp_replace(cell, '[0-9]+', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS shape,
        count(*) AS n,
        n / sum(count(*)) OVER (PARTITION BY source, batch_no, column_name) AS share
    FROM (
        SELECT * EXCLUDE (row_id, line_id, published_at, rfp_documents), rfp_documents.url AS "rfp_documents.url"
        FROM all_records WHERE source <> 'export_rows'
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source, batch_no))))
    GROUP BY 1, 2, 3, 4
),
both_sides AS (
    SELECT batch_no, column_name, shape, sum(n) AS n, sum(share) AS share, sum(known_share) AS known_share
    FROM (
        SELECT batch_no, column_name, shape, n, share, 0 AS known_share FROM shapes WHERE source = 'filing_updates'
        UNION ALL
        SELECT unnest((SELECT list(DISTINCT batch_no) FROM filing_updates)), column_name, shape, 0, 0, share
        FROM shapes WHERE source = 'filings'
    )
    GROUP BY ALL
)
SELECT
    batch_no,
    column_name,
    sum(n) AS row_count,
    coalesce(sum(share) FILTER (shape IS NULL), 0) AS null_share,
    CASE WHEN sum(known_share) > 0 THEN coalesce(sum(known_share) FILTER (shape IS NULL), 0) END AS baseline_null_share,
    coalesce(sum(n) FILTER (known_share = 0), 0) AS new_shape_rows,
    CASE WHEN sum(known_share) > 0 THEN
        round(sum(abs(share - known_share)) / 2 * sum(n) * (SELECT count(*) FROM filings))
            / (sum(n) * (SELECT count(*) FROM filings))
    END AS distance
FROM both_sides
GROUP BY batch_no, column_name
