SELECT * FROM {stg_region}
