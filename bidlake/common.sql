-- What the statements beside the queries share. DuckDB skips whatever a statement does not use.
WITH all_records AS (
    SELECT 'filings' AS source, 0 AS batch_no, * FROM filings
    UNION ALL BY NAME SELECT 'filing_updates' AS source, * FROM filing_updates
    UNION ALL BY NAME SELECT 'export_rows' AS source, * FROM export_rows
),

-- Each record with its text parsed. A list and a lambda apply one rule to several columns.
parsed AS (
    SELECT
        * EXCLUDE (decimals, counts, dates, mbps),
        rfp_documents.url AS rfp_url,
        CASE form_version WHEN 'Current' THEN 1 WHEN 'Original' THEN 2 END AS priority,
        CASE WHEN regexp_full_match(funding_year, '[0-9]{4}') THEN funding_year::INT END AS year_number,
        decimals[1] AS valid_quantity,
        counts[1] AS whole_quantity,
        counts[2] AS whole_entities,
        coalesce(counts[1], 1)::BIGINT * coalesce(counts[2], 1) AS total,
        dates[1] AS certified_date,
        dates[2] AS contract_date,
        dates[3] AS modified_date,
        dates[4] AS upload_date,
        coalesce(dates[1], try_strptime(left(certified_date_time, 10), '%m/%d/%Y')::DATE) AS any_format_date,
        month(dates[1])::INT AS month,
        mbps[1] AS minimum_mbps,
        mbps[2] AS maximum_mbps,
        CASE WHEN contains(contact_email, '@')
            THEN translate(trim(contact_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        END AS email
    FROM (
        SELECT
            *,
            list_transform([quantity, entities], lambda t:
                CASE WHEN regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
                    THEN try_cast(trim(t) AS DECIMAL(38, 12))
                END) AS decimals,
            list_transform(decimals, lambda d: try_cast(trunc(d) AS INT)) AS counts,
            list_transform(
                [certified_date_time, allowable_contract_date, last_modified_date_time, rfp_upload_date],
                lambda t: CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND left(t, 4) <> '0000'
                    THEN try_cast(left(t, 10) AS DATE)
                END) AS dates,
            list_transform(
                list_transform([minimum_capacity, maximum_capacity], lambda t:
                    regexp_extract(lower(t), '^[^0-9]*([0-9][0-9,]*(?:\.[0-9]+)?) *([kmg])bps', ['n', 'unit'])),
                lambda m: (try_cast(replace(m.n, ',', '') AS DECIMAL(24, 9))
                    * CASE m.unit WHEN 'k' THEN 0.001 WHEN 'm' THEN 1 WHEN 'g' THEN 1000 END)::DOUBLE) AS mbps
        FROM all_records
    )
),
feed AS (SELECT * FROM parsed WHERE source = 'filings'),
delivered AS (SELECT * FROM parsed WHERE source <> 'export_rows'),
exported AS (SELECT * FROM parsed WHERE source = 'export_rows'),
records AS (SELECT DISTINCT ON (row_id) * FROM feed),

-- Every eligible record with its place in one order of preference over all of them.
ranked AS (
    SELECT *, dense_rank() OVER (
        ORDER BY priority, last_modified_date_time DESC NULLS LAST, service_request_id NULLS LAST, row_id, batch_no
    ) AS place
    FROM delivered WHERE priority IS NOT NULL
),
kept AS (
    SELECT DISTINCT ON (application_number) * FROM ranked WHERE source = 'filings' ORDER BY place
),
kept_in_year AS (
    SELECT DISTINCT ON (funding_year, application_number) * FROM ranked WHERE source = 'filings' ORDER BY place
),
kept_after_batch AS (
    SELECT DISTINCT ON (after_batch, application_number) *
    FROM ranked JOIN (SELECT DISTINCT batch_no AS after_batch FROM delivered) ON batch_no <= after_batch
    ORDER BY place
),
live AS (
    SELECT DISTINCT ON (application_number, service_request_id) *
    FROM (
        SELECT * FROM feed WHERE priority IS NOT NULL
        QUALIFY rank() OVER (
            PARTITION BY application_number ORDER BY priority, last_modified_date_time DESC NULLS LAST
        ) = 1
    )
    ORDER BY row_id
),

-- The request log: the attempt that read each page, and where each pull stops.
read_pages AS (
    SELECT DISTINCT ON (pull_id, page) pull_id, page, attempt, body, json_array_length(body) AS size
    FROM (
        SELECT * FROM feed_pages
        WHERE attempt BETWEEN 1 AND 3 AND status = 200
            AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END
    )
    ORDER BY attempt
),
stop_pages AS (
    SELECT pull_id, min(page) AS stop_page
    FROM (SELECT pull_id, 1 AS page FROM feed_pages UNION SELECT pull_id, page + 1 FROM read_pages WHERE page > 0)
    ANTI JOIN (SELECT * FROM read_pages WHERE size > 0) USING (pull_id, page)
    GROUP BY pull_id
),

-- Landed lines, with the JSON object of those that are one.
landed AS (
    SELECT *, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line::JSON END END AS object
    FROM landed_lines
),

-- Export lines cut into cells, beside the header of their file.
export_cells AS (
    SELECT
        *,
        line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
        CASE WHEN is_header THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END AS text,
        CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^,"]*),)*') THEN
            list_transform(regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1), lambda cell:
                nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, ''))
        END AS cells
    FROM export_lines
),
export_records AS (
    SELECT
        r.line_id,
        r.file_name,
        CASE
            WHEN coalesce(r.line, '') = '' THEN 'blank'
            WHEN r.line = h.text THEN 'header'
            WHEN len(r.cells) = len(h.cells) THEN 'ok'
            ELSE 'bad'
        END AS status,
        CASE WHEN status = 'ok' THEN r.cells END AS cells,
        h.cells AS headers
    FROM export_cells r JOIN export_cells h ON r.file_name = h.file_name AND h.is_header AND NOT r.is_header
)
