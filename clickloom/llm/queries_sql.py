"""Reference DuckDB SQL for some of the queries, written against views named after the corpus tables.

These use brute-force pairwise comparison, so they serve as a specification and are only suitable for small corpora.
"""

_ASCII_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BENCHMARK_CONTAMINATION = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS number, doc_id,
           regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM benchmark
), item_windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM items WHERE len(words) > 0
), text_windows AS (
    SELECT number, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM texts JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(words)
), hit_words AS (
    SELECT number, item_id, unnest(range(start, start + size)) AS place
    FROM text_windows JOIN item_windows USING (passage, size)
), hits AS (
    SELECT number, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM hit_words GROUP BY number
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (number)
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), intersections AS (
    SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT source, target FROM intersections JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
    WHERE 100 * shared >= 75 * (a.size + b.size - shared)
), reachable AS (
    SELECT source, target FROM links
    UNION
    SELECT reachable.source, links.target FROM reachable JOIN links ON links.source = reachable.target
), components AS (
    SELECT source AS doc_id, min(target) AS smallest FROM reachable GROUP BY source
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(smallest, doc_id) AS component_id,
       doc_id = component_id AS kept
FROM texts LEFT JOIN sizes USING (doc_id) LEFT JOIN components USING (doc_id)
"""

# Computes only the `license_findings` columns for the three base licenses.
BASE_LICENSE_PLACES = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS number, doc_id,
           regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT number, unnest(range(len(words))) AS start,
           unnest([
               CASE WHEN words[i:i + 1] = ['mit', 'license'] THEN 'mit'
                    WHEN words[i:i + 1] = ['apache', 'license'] THEN 'apache'
                    WHEN words[i:i + 2] = ['general', 'public', 'license'] THEN 'gpl' END
               FOR i IN range(1, len(words) + 1)
           ]) AS label
    FROM texts
), found AS (
    SELECT number, count(*) AS n_base, min(start) AS first_word, max(start) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM places WHERE label IS NOT NULL GROUP BY number
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
       coalesce(base_labels, '') AS base_labels
FROM texts LEFT JOIN found USING (number)
"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM (SELECT lang, {_ASCII_LOWER} AS text FROM documents)
), occurrences AS (
    SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
    FROM (SELECT *, unnest(range(1, 6)) AS size FROM pieces)
), counts AS (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), candidates AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a FROM counts WHERE len(words) > 1 AND f >= 100
), cuts AS (
    SELECT cut.lang, phrase, a, head.f AS l, tail.f AS r, n,
           (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) cut
    JOIN counts head ON head.lang = cut.lang AND head.words = cut.words[:k]
    JOIN counts tail ON tail.lang = cut.lang AND tail.words = cut.words[k + 1:]
    JOIN totals ON totals.lang = cut.lang
    QUALIFY row_number() OVER (PARTITION BY cut.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM cuts
WHERE NOT EXISTS (
    FROM candidates longer
    WHERE longer.lang = cuts.lang AND longer.phrase <> cuts.phrase AND longer.a >= cuts.a
      AND contains(' ' || longer.phrase || ' ', ' ' || cuts.phrase || ' ')
)
QUALIFY rank <= 2000
"""
