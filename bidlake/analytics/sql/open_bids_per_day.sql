SELECT
    billed_entity_state, bid_date, count(*) AS open_bids,
    count(*) FILTER (bid_date = certified_date) AS opened,
    count(*) FILTER (bid_date = contract_date - 1) AS closing
FROM (
    SELECT *, certified_date + unnest(range(contract_date - certified_date))::INT AS bid_date
    FROM kept WHERE contract_date > certified_date
)
GROUP BY billed_entity_state, bid_date
