SELECT *, 'kept' AS load_action FROM dim_products
UNION ALL
SELECT product_id, 'Unknown Product', 'Unknown Category', 'Unknown Subcategory', NULL, 'inserted'
FROM ${sold_products} sold
ANTI JOIN dim_products USING (product_id)
