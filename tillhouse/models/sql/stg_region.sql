SELECT * RENAME (region_code AS id) FROM ecom_region
