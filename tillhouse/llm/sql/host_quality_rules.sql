WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           nullif(regexp_extract(lower(source),
               '^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)', 1), '') AS host
    FROM documents
), windows AS (
    SELECT number, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM (SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
), repeats AS (
    SELECT number, count(DISTINCT covered) AS n_covered
    FROM (SELECT number, unnest(range(place, place + 8)) AS covered
          FROM windows QUALIFY count(*) OVER (PARTITION BY number, phrase) > 1)
    GROUP BY number
), measures AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           base_failed OR 2 * n_symbols > n_words
               OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words AS failed,
           host
    FROM texts LEFT JOIN repeats USING (number)
), hosts AS (
    SELECT host, count(*)::DOUBLE AS n, count_if(failed)::DOUBLE AS k
    FROM measures WHERE host IS NOT NULL GROUP BY host
), moments AS (
    SELECT sum(k) / sum(n) AS rate, count(*) - 1 AS by_chance,
           (sum(k * k / n) - sum(k) * rate) / (rate * (1 - rate)) AS chi_square,
           (chi_square - by_chance) / (sum(n) - sum(n * n) / sum(n) - by_chance) AS excess,
           count(*) < 2 OR sum(n) = count(*) OR rate IN (0, 1) AS uniform
    FROM hosts
), prior AS (
    SELECT if(uniform, 1 / 2, rate) AS mean,
           if(uniform, 1 / 3, least(greatest(excess, 0), 1 / 3)) AS rho
    FROM moments
), verdicts AS (
    SELECT host, (SELECT (rho * k + (1 - rho) * mean) / (rho * n + 1 - rho) FROM prior) AS shrunk
    FROM hosts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND (shrunk > 0.6) IS NOT TRUE AS kept,
       host, shrunk AS host_failure_rate, (shrunk > 0.6) IS TRUE AS host_failed
FROM measures LEFT JOIN verdicts USING (host)
