SELECT product_id, product_name, product_code, unit_price, subcategory_name, category_name
FROM products
JOIN subcategories USING (subcategory_id)
JOIN categories USING (category_id)
