"""Reference implementations of corpus queries in plain DuckDB SQL."""

QUALITY_VERDICTS = r"""
WITH split AS (
    SELECT doc_id, body,
           coalesce(nullif(lower(regexp_extract(
               source, '^\w+://(?:[^/?#@]*@)?(?i:www\.)?([^/?#:]+)', 1
           )), ''), source) AS host,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, source, coalesce(text, '') AS body FROM documents)
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
),
twice AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
),
repeated AS (
    SELECT doc_id, count(DISTINCT covered) AS covered
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS covered FROM twice) GROUP BY doc_id
),
signals AS (
    SELECT doc_id, host, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 10 * n_words
                       OR 100 * n_dup_lines > 30 * len(lines) AS failed
    FROM split LEFT JOIN repeated USING (doc_id)
),
hosts AS (
    SELECT host, count(*) AS pages, avg(failed::INT) AS rate
    FROM signals WHERE host IS NOT NULL GROUP BY host
),
moments AS (
    SELECT *, avg(rate) OVER () AS mean, var_samp(rate) OVER () AS variance,
           avg(1 / pages) OVER () AS by_chance
    FROM hosts
),
verdicts AS (
    SELECT host,
           CASE WHEN variance > 0 AND by_chance < 1
                THEN (variance / (mean * (1 - mean)) - by_chance) / (1 - by_chance)
                ELSE 0 END AS correlation,
           greatest(2, 1 / greatest(correlation, 1 / 1001) - 1) AS strength,
           (rate * pages + mean * strength) / (pages + strength) AS shrunk_rate,
           shrunk_rate > 0.5 AND round(rate - mean, 9) > 0 AS rejected
    FROM moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND rejected IS NOT TRUE AS kept, host, shrunk_rate
FROM signals LEFT JOIN verdicts USING (host)
"""
