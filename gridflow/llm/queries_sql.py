"""DuckDB equivalents of the parts of ``gridflow.llm.queries`` that can be expressed in SQL."""

import string

from gridflow.llm.queries import URL_RULES


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _split_words_sql(expr: str) -> str:
    return rf"regexp_extract_all({expr}, '[^\x20\x09-\x0D]+')"


BASE_COUNTS = rf"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS content, {_split_words_sql("content")} AS words,
            list_filter(string_split(content, chr(10)), lambda line: len({_split_words_sql("line")}) > 0) AS lines
        FROM documents
    ), windows AS (
        SELECT doc_id, place, list(word) OVER five AS words
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
        WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    ), repeated AS (
        SELECT doc_id, count(DISTINCT covered) AS covered
        FROM (
            SELECT doc_id, unnest(range(place, place + 5)) AS covered
            FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1)
        )
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols, len(lines) - list_unique(lines) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM texts LEFT JOIN repeated USING (doc_id)
"""

NEAR_DUPLICATE_CLASSES = f"""
    WITH RECURSIVE texts AS (SELECT doc_id, {_split_words_sql(_ascii_lower_sql("text"))} AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER three AS shingle
        FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
        WINDOW three AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
        QUALIFY place <= greatest(n - 2, 1)
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), links AS (
        SELECT one, other
        FROM (
            SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
            FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
        )
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
    ), reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION
        SELECT doc_id, other FROM reach JOIN links ON reached = one
    )
    SELECT doc_id, n_shingles, component_id, doc_id = component_id AS kept,
        count(*) OVER (PARTITION BY component_id) AS component_size
    FROM sizes JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
"""

MATCHING_URL_RULES = f"""
    WITH urls AS (
        SELECT page_id, {_ascii_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    ), rules (verdict, domain, prefix) AS (VALUES {", ".join(map(repr, URL_RULES))})
    SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
    FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    GROUP BY ALL
"""
