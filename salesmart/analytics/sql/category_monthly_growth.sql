WITH months AS (
    SELECT category_id, date_trunc('month', date)::DATE AS month_start, sum(total_amount) AS total
    FROM sales_facts
    JOIN time_dimension USING (time_id)
    JOIN products USING (product_id)
    JOIN subcategories USING (subcategory_id)
    JOIN categories USING (category_id)
    GROUP BY ALL
)
SELECT this.category_id,
       this.month_start,
       this.total::DOUBLE AS total_sales,
       CASE WHEN month_ago.total > 0 THEN total_sales / month_ago.total END AS month_ratio,
       CASE WHEN year_ago.total > 0 THEN total_sales / year_ago.total END AS year_ratio
FROM months this
LEFT JOIN months month_ago ON month_ago.category_id = this.category_id
    AND month_ago.month_start = this.month_start - INTERVAL 1 MONTH
LEFT JOIN months year_ago ON year_ago.category_id = this.category_id
    AND year_ago.month_start = this.month_start - INTERVAL 12 MONTH
