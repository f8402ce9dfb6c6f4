"""DuckDB reference queries for the parts of the corpus jobs that SQL can express. Tests check job output against them."""

_WORD = r"'[^\x20\x09-\x0D]+'"
_A_TO_Z = "abcdefghijklmnopqrstuvwxyz"

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), upper('{_A_TO_Z}'), '{_A_TO_Z}'), {_WORD}) AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (s) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

TEXT_COUNTS = f"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, {_WORD}) AS w,
           [line FOR line IN string_split(t, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents),
runs AS (
    SELECT doc_id, unnest(range(1, len(w) - 1)) AS i, unnest([w[j:j + 2] FOR j IN range(1, len(w) - 1)]) AS run
    FROM parts),
repeated AS (SELECT doc_id, i FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT doc_id, count(DISTINCT i + step) AS n FROM repeated, unnest([0, 1, 2]) steps(step) GROUP BY ALL)
SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars,
       len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""

SECRET_COUNTS = r"""
WITH found AS (
    SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(
        t, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2) AS assigned
    FROM documents)
SELECT doc_id, len([v FOR v IN assigned IF length(v) >= 6]) AS n_assign,
       len([m FOR m IN regexp_extract_all(t, 'AKIA[A-Z0-9]+') IF length(m) >= 20]) AS n_access,
       len([m FOR m IN regexp_extract_all(t, '[0-9a-f]+') IF length(m) >= 24]) AS n_hex
FROM found
"""

ARCHIVE_RECORDS = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
responses AS (
    SELECT *, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS response FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(response = page_id, 'response', 'revisit') AS record_type, nullif(response, page_id) AS refers_to
FROM responses
"""
