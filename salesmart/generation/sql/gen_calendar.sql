WITH days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM time_dimension
)
SELECT row_number() OVER (ORDER BY date) AS time_id,
       date,
       year(date)::INTEGER AS year,
       'Q' || quarter(date) AS quarter,
       month(date)::INTEGER AS month,
       monthname(date) AS month_name,
       day(date)::INTEGER AS day,
       isodow(date)::INTEGER AS weekday,
       dayname(date) AS weekday_name
FROM days
