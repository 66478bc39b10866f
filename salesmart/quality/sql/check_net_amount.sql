SELECT DISTINCT sale_id,
       total_amount,
       round(quantity::DECIMAL(20, 0) * unit_price * (1 - discount), 2)::DECIMAL(24, 2)
           AS net_amount,
       (total_amount - net_amount)::DECIMAL(24, 2) AS difference
FROM sales_facts
WHERE net_amount IS NOT NULL AND total_amount IS DISTINCT FROM net_amount
