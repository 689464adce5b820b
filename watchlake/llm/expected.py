"""DuckDB reference queries for the corpus queries whose expected results SQL can express.

They favor clear correctness over performance: every n-gram and every pair is enumerated.
"""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_ALPHANUMERIC_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_WORD = r"'[^\x20\x09-\x0D]+'"

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC_WORD}) AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, least(len(words), 13) AS width, words
    FROM (SELECT *, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC_WORD}) AS words FROM benchmark)
    WHERE len(words) > 0
), windows AS (
    SELECT item_id, unnest(
        [array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]
    ) AS run
    FROM items
), runs AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place, unnest(
        [array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]
    ) AS run
    FROM docs, (SELECT DISTINCT width FROM items)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
        FROM runs JOIN windows USING (run)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

ARCHIVED_PAGES_SQL = """
WITH measured AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY html) AS original,
        IF(payload_bytes >= 100 AND original < page_id, original, NULL) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to, url
FROM measured
"""

QUALITY_RULE_LEDGER_SQL = rf"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents
), repeated AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
            unnest(words[:-3]) AS one, unnest(words[2:-2]) AS two, unnest(words[3:]) AS three
        FROM docs
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, one, two, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS word FROM repeated)
    GROUP BY doc_id
), ledger AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        len([w FOR w IN words IF NOT regexp_matches(w, '\pL')]) AS n_letterless,
        len([w FOR w IN words IF regexp_full_match(w, '\p{{Ll}}{{1,3}}')]) AS n_function_words,
        (n_words < 50)::BIGINT
            + 2 * (100 * n_repeat_words > 50 * n_words)::INT
            + 4 * (word_chars < 3 * n_words OR word_chars > 10 * n_words)::INT
            + 8 * (10 * n_symbols > n_words)::INT
            + 16 * (5 * n_letterless > n_words)::INT
            + 32 * (5 * len(regexp_extract_all(body, '\p{{Lu}}')) > 2 * word_chars)::INT
            + 64 * (10 * n_dup_lines > 3 * len(lines))::INT
            + 128 * (5 * len(regexp_extract_all(body, '!')) > n_words)::INT
            + 256 * (n_words < 4 * len(lines))::INT
            + 512 * (20 * n_function_words < n_words)::INT AS failure_bits
    FROM docs LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failure_bits % 4 > 0 AS base_failed,
    failure_bits % 64 = 0 AND bit_count(failure_bits) <= 1 AS kept,
    failure_bits, 2 AS policy_version
FROM ledger
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD}) AS words FROM documents
), shingles AS (
    SELECT doc_id,
        concat_ws(' ', unnest(words[:-3]), unnest(words[2:-2]), unnest(words[3:])) AS shingle
    FROM docs WHERE len(words) >= 3
    UNION
    SELECT doc_id, array_to_string(words, ' ') FROM docs WHERE len(words) IN (1, 2)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id, doc_id = min(other) AS kept
FROM reached
GROUP BY doc_id
"""
