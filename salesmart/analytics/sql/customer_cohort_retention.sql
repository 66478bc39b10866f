WITH sales AS (
    SELECT customer_id, date, total_amount,
           date_trunc('month', min(date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM sales_facts
    JOIN customers USING (customer_id)
    JOIN time_dimension USING (time_id)
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS size FROM sales GROUP BY ALL)
SELECT cohort_month,
       date_diff('month', cohort_month, date)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers,
       active_customers / any_value(size) AS retention,
       sum(total_amount)::DOUBLE AS total_sales
FROM sales
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since
