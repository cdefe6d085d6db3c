WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT number, string_agg(word, ' ') OVER ahead AS shingle
    FROM (SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY count(*) OVER ahead = 4 OR place = 1
), sizes AS MATERIALIZED (
    SELECT number, doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (number) GROUP BY number, doc_id
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM (SELECT x.number AS one, y.number AS other, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL) AS pairs
    JOIN sizes a ON a.number = pairs.one
    JOIN sizes b ON b.number = pairs.other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sizes
LEFT JOIN (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY ALL) USING (doc_id)
