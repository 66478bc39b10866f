WITH added AS (
    SELECT last_id + k AS time_id, last_day + k::INTEGER AS date
    FROM (SELECT max(time_id) AS last_id, max(date) AS last_day FROM time_dimension),
         generate_series(1, 365) steps(k)
    WHERE last_id IS NOT NULL
)
SELECT time_id,
       date,
       year(date)::INTEGER AS year,
       'Q' || quarter(date) AS quarter,
       month(date)::INTEGER AS month,
       monthname(date) AS month_name,
       day(date)::INTEGER AS day,
       isodow(date)::INTEGER AS weekday,
       dayname(date) AS weekday_name,
       (SELECT count(*) FROM sales_facts WHERE time_id = added.time_id) AS waiting_sales
FROM added
