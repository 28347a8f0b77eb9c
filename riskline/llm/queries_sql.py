"""Brute-force DuckDB reference SQL for the corpus query columns that do not depend on a model."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"

LICENSE_NAME_MATCHES = f"""
WITH split AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split),
ahead AS (
    SELECT doc_id, place, string_agg(word || ' ', '')
        OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS passage
    FROM placed
),
names(phrase, label) AS (
    VALUES ('gnu general public license ', 'gpl'), ('apache license ', 'apache'), ('cc by ', 'cc-by'),
        ('mit license ', 'mit')
),
found AS (SELECT doc_id, place, label FROM ahead JOIN names ON starts_with(passage, phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_WINDOW_HITS = f"""
WITH split AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT coalesce(item_id::VARCHAR, '') AS item, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item, least(len(words), 10) AS size,
        unnest([array_to_string(words[i : i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM items WHERE len(words) > 0
),
passages AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM split, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + size)) AS word FROM passages JOIN windows USING (passage, size)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

TEXT_STATISTICS = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_NON_WHITESPACE_PATTERN}) AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, {_NON_WHITESPACE_PATTERN})] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
        unnest([array_to_string(words[i : i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS passage
    FROM split
),
repeated AS (
    SELECT doc_id, count(DISTINCT word) AS n_repeated FROM (
        SELECT doc_id, unnest(range(place, place + 3)) AS word
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1)
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)
"""

SHINGLE_COMPONENTS = f"""
WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_NON_WHITESPACE_PATTERN}) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i : i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id FROM reach JOIN sizes USING (doc_id) GROUP BY ALL
"""
