WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, item,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents
          UNION ALL BY NAME
          SELECT coalesce(item_id::VARCHAR, '') AS item, text FROM benchmark)
), stretches AS MATERIALIZED (
    SELECT number, item, place, list(word) OVER ahead AS stretch
    FROM (SELECT number, item, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM texts)
    WINDOW ahead AS (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), windows AS (
    SELECT DISTINCT item, len(stretch) AS size, array_to_string(stretch, ' ') AS phrase
    FROM stretches WHERE item IS NOT NULL AND (len(stretch) = 10 OR place = 1)
), passages AS (
    SELECT number, place, size, array_to_string(stretch[1 : size], ' ') AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size
          FROM stretches WHERE item IS NULL)
), hits AS (
    SELECT number, item, unnest(range(place, place + size)) AS covered
    FROM passages JOIN windows USING (size, phrase)
)
SELECT doc_id, n_words, count(DISTINCT covered) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT number, doc_id, coalesce(len(words), 0) AS n_words FROM texts WHERE item IS NULL)
LEFT JOIN hits USING (number)
GROUP BY number, doc_id, n_words
