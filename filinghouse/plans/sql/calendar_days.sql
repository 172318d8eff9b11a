SELECT
    full_date - DATE '1999-12-31' AS date_id,
    full_date,
    year(full_date)::INT AS fiscal_year,
    year(full_date)::INT AS year,
    quarter(full_date)::INT AS quarter,
    month(full_date)::INT AS month,
    weekofyear(full_date)::INT AS week,
    day(full_date)::INT AS day,
    dayname(full_date) IN ('Saturday', 'Sunday') AS is_weekend
FROM (SELECT range::DATE AS full_date FROM range(DATE '2000-01-01', DATE '2100-01-02', INTERVAL 1 DAY))
