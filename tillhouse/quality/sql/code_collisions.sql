SELECT replace(column_name, '_code', '') AS dimension, cleaned AS clean_id,
       count(DISTINCT raw) AS raw_codes, count(*) AS line_count,
       count(*) FILTER (raw <> cleaned) AS changed_lines,
       count(DISTINCT raw) FILTER (raw_is_key) AS dimension_keys,
       dimension_keys > 1 AS merges_members
FROM {line_codes}
GROUP BY 1, 2
HAVING raw_codes > 1
