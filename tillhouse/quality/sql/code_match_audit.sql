SELECT column_name,
       CASE WHEN raw IS NULL THEN 'missing'
            WHEN raw_is_key AND raw = cleaned THEN 'clean'
            WHEN raw_is_key AND cleaned_is_key THEN 'redirected'
            WHEN cleaned_is_key THEN 'repaired'
            WHEN raw_is_key THEN 'broken'
            WHEN nearly_a_key THEN 'case_or_space'
            ELSE 'unknown' END AS outcome,
       count(*) AS line_count, sum(net_sales)::DECIMAL(34, 4) AS net_sales
FROM {line_codes}
GROUP BY ALL
