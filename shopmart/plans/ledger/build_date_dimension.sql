WITH days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT o_orderdate::DATE AS day FROM orders UNION SELECT l_shipdate::DATE FROM lineitem)
)
SELECT strftime(day, '%Y%m%d')::INT AS date_key, day AS date, year(day)::INT AS year,
    quarter(day)::INT AS quarter, month(day)::INT AS month,
    date_trunc('month', day)::DATE AS month_start, isoyear(day)::INT AS iso_year,
    week(day)::INT AS iso_week, isodow(day)::INT AS iso_weekday, isodow(day) >= 6 AS is_weekend
FROM days
