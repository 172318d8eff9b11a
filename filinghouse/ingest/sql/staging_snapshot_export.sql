SELECT
    feed,
    unnest(['table', 'snapshot']) AS source,
    period_year,
    count(*) AS row_count,
    count(DISTINCT business_key) AS distinct_keys,
    count(*) FILTER (lacks_value) AS null_values,
    sum(amount)::BIGINT AS amount_total
FROM ($staged_rows)
GROUP BY feed, period_year
