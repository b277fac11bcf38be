"""DuckDB reference queries for the results that can be expressed in SQL. Written for clarity rather than speed."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_FIVE_WORD_WINDOWS_CTE = """
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, list(word) OVER ahead AS five FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING))"""

TEXT_METRICS_SQL = rf"""
WITH split AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS_EXPR} AS words FROM documents),
{_FIVE_WORD_WINDOWS_CTE},
repeated AS (
    SELECT doc_id, place FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) AS steps(step) GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines,
        coalesce(n, 0) AS n_repeat_words
    FROM split LEFT JOIN covered USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM measured
"""

MATCHING_URL_RULES_SQL = """
WITH rules(domain, start) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')),
parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, arg_max(domain || start, length(domain || start)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
GROUP BY page_id, host, path
"""

WARC_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda n:
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, 5 * n + 1, 5))::INT]), '') AS payload_digest,
    CASE WHEN page_id = last_id THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(last_id, page_id) AS refers_to
FROM payloads
"""

NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
split AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM lowered),
{_FIVE_WORD_WINDOWS_CTE},
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(five, ' ') AS shingle FROM windows WHERE len(five) = 5 OR place = 1),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT one.doc_id AS one_id, other.doc_id AS other_id, count(*) AS n
    FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY ALL),
links AS (
    SELECT one_id, other_id FROM shared
    JOIN sizes AS one ON one.doc_id = one_id JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * shared.n >= 75 * (one.n + other.n - shared.n)),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other_id FROM reached JOIN links ON links.one_id = reached.other_id)
SELECT doc_id, n AS n_shingles, min(other_id) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalised WINDOW same AS (PARTITION BY text)
"""
