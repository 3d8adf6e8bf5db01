"""DuckDB statements of the corpus reports, written from their definitions rather than by the operators' methods."""

_WORDS = r"coalesce(regexp_extract_all({}, '[^\x20\x09-\x0D]+'), [])"
_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

SITE_VERDICTS_SQL = f"""
WITH rules(verdict, site, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parts AS (
    SELECT page_id,
           coalesce({_ASCII_LOWER.format("regexp_extract(url, '://([^/?#]*)', 1)")}, '') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path,
       arg_max(site || prefix, length(site || prefix)) AS rule,
       arg_max(verdict, length(site || prefix)) AS verdict
FROM parts LEFT JOIN rules ON (host = site OR ends_with(host, '.' || site)) AND starts_with(path, prefix)
GROUP BY ALL
"""

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, {_WORDS.format(_ASCII_LOWER.format("text"))} AS words FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[place:place + 4], ' ')
        FOR place IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0
    ]) AS shingles
    FROM worded
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM members one JOIN members other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reach.doc_id, other_id FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sets JOIN reach USING (doc_id)
GROUP BY doc_id
"""

QUALITY_MEASURES_SQL = rf"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS.format("text")} AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
           unnest([words[place:place + 2] FOR place IN range(1, len(words) - 1)]) AS three
    FROM worded
), repeated AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) AS shifts(shift)
    GROUP BY doc_id
), lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM worded
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_repeat_words, 0) AS n_repeat_words,
       len(words) < 50 OR 2 * coalesce(n_repeat_words, 0) > len(words) AS base_failed
FROM lined LEFT JOIN repeated USING (doc_id)
"""

TOP_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM documents, unnest(regexp_split_to_array({_ASCII_LOWER.format("text")}, '[.,;:!?\x0A-\x0D]')) AS each(piece)
), starts AS (
    SELECT lang, unnest([words[place:place + 3] FOR place IN range(1, len(words) + 1)]) AS words FROM pieces
), counts AS (
    SELECT lang, words[:size] AS words, count(*) AS f
    FROM starts JOIN range(1, 5) AS sizes(size) ON size <= len(words)
    GROUP BY ALL HAVING f >= 30
), cuts AS (
    SELECT whole.lang, array_to_string(whole.words, ' ') AS phrase, whole.f AS a, head.f AS l, rest.f AS r,
           (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) AS whole
    JOIN counts AS head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN counts AS rest ON rest.lang = whole.lang AND rest.words = whole.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM cuts JOIN (SELECT lang, count(*) AS n FROM starts GROUP BY lang) USING (lang)
WHERE NOT EXISTS (
    FROM cuts AS longer
    WHERE longer.lang = cuts.lang AND longer.phrase != cuts.phrase AND 100 * longer.a >= 80 * cuts.a
      AND contains(' ' || longer.phrase || ' ', ' ' || cuts.phrase || ' ')
)
QUALIFY rank <= 2000
"""
