SELECT * RENAME (product_code AS id, product AS product_name, subcategory AS sub_category)
FROM ecom_product
