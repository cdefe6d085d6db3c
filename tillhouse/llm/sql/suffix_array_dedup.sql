WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, encode(coalesce(text, '')) AS content,
           octet_length(content) AS n_bytes,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), stretches AS MATERIALIZED (
    -- Overlapping parts, so that no window has to carry its whole text along.
    SELECT number, origin, content[origin + 1 : origin + 4000 + 399] AS part
    FROM (SELECT number, content, unnest(range(0, n_bytes, 4000)) AS origin FROM texts)
), repeated AS (
    SELECT number, start
    FROM (SELECT number, origin + step AS start, md5_number(part[step + 1 : step + 400]) AS digest
          FROM (SELECT *, unnest(range(octet_length(part) - 399)) AS step FROM stretches))
    QUALIFY count(*) OVER (PARTITION BY digest) > 1
), gaps AS (
    -- What stays lies between the end of one repeated window and the start of the next.
    SELECT number, start AS until, lag(start + 400, 1, 0) OVER in_text AS since
    FROM (FROM repeated UNION ALL SELECT number, n_bytes FROM texts)
    WINDOW in_text AS (PARTITION BY number ORDER BY start)
    QUALIFY since < until OR since = 0
), word_stretches AS MATERIALIZED (
    SELECT number, origin, words[origin + 1 : origin + 500 + 50] AS part
    FROM (SELECT number, words, unnest(range(0, len(words), 500)) AS origin FROM texts)
), word_windows AS (
    SELECT number, start
    FROM (SELECT number, origin + step AS start,
                 md5_number(array_to_string(part[step + 1 : step + 51], ' ')) AS digest
          FROM (SELECT *, unnest(range(len(part) - 50)) AS step FROM word_stretches))
    QUALIFY count(*) OVER (PARTITION BY digest) > 1
), repeated_words AS (
    -- Each repeated window adds the words that the one before it has not covered.
    SELECT number, sum(least(start - previous, 51))::BIGINT AS covered
    FROM (SELECT *, lag(start, 1, -51) OVER (PARTITION BY number ORDER BY start) AS previous
          FROM word_windows)
    GROUP BY number
)
SELECT doc_id, n_bytes, n_bytes - sum(until - since)::BIGINT AS n_removed,
       count(*) FILTER (until < n_bytes) AS n_spans,
       sha256(unhex(string_agg(hex(content[since + 1 : until]), '' ORDER BY since))) AS kept_sha256,
       coalesce(covered, 0) AS n_repeated_words
FROM texts JOIN gaps USING (number) LEFT JOIN repeated_words USING (number)
GROUP BY number, doc_id, n_bytes, covered
