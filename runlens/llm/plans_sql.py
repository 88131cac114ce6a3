"""DuckDB queries over the corpus tables for the plans that can be fully expressed in SQL."""

_LOWERCASE_WORDS_SQL = r"""
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE split AS ({_LOWERCASE_WORDS_SQL}),
sets AS (
    SELECT doc_id, CASE WHEN len(words) < 2 THEN words ELSE list_distinct(
        list_transform(list_zip(words[:-2], words[2:]), lambda pair: pair[1] || ' ' || pair[2])
    ) END AS shingles
    FROM split
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, len(any_value(shingles)) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda place: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        1 + ((('0x' || substr(digest, place // 4 * 5 + 1, 5))::BIGINT >> (15 - place % 4 * 5)) & 31)
    ]), '') AS payload_digest,
    CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
"""

BACKOFF_SCORES_SQL = f"""
WITH split AS ({_LOWERCASE_WORDS_SQL}),
tokens AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS w, generate_subscripts(words, 1) AS place
    FROM split
),
ngrams AS (
    SELECT *, lag(w, 1) OVER text AS v, lag(w, 2) OVER text AS u
    FROM tokens WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
counts AS (
    SELECT doc_id, place, greatest(count(*) OVER () - n_words, 1) AS total,
        count(*) OVER (PARTITION BY w) - count(*) OVER (PARTITION BY w, doc_id) AS c1,
        count(v) OVER (PARTITION BY v, w) - count(v) OVER (PARTITION BY v, w, doc_id) AS c2,
        count(u) OVER (PARTITION BY u, v, w) - count(u) OVER (PARTITION BY u, v, w, doc_id) AS c3
    FROM ngrams
),
scores AS (
    SELECT doc_id, c1 = 0 AS is_unknown,
        least(place, 3) - (c1 > 0)::INT - (c2 > 0)::INT - (c3 > 0)::INT AS backoffs,
        CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER text
             WHEN c2 > 0 THEN c2 / lag(c1) OVER text
             ELSE greatest(c1, 1) / total END AS frequency
    FROM counts WINDOW text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(frequency) AS n_words, count(*) FILTER (is_unknown) AS n_unknown,
    count(*) FILTER (backoffs > 0) AS n_backed_off,
    coalesce(sum(log10(frequency * pow(0.4, backoffs))), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scores USING (doc_id)
GROUP BY doc_id
"""
