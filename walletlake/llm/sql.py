"""Reference DuckDB queries for the job outputs. They assume non-null, unique ids."""

from walletlake.llm.quality import STOP_WORDS

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

QUALITY_REPORT = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS five FROM numbered
), repeated AS (
    SELECT doc_id, place FROM windows WHERE place >= 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place - back) AS n FROM repeated, range(5) AS steps(back) GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered.n, 0) AS n_repeat_words,
           len([word FOR word IN words IF list_contains({sorted(STOP_WORDS)}, lower(word))]) AS n_stop_words,
           len([word FOR word, place IN words IF word = words[place - 1]]) AS n_stutters,
           len(lines) AS n_lines,
           len([line FOR line IN lines IF regexp_matches(line, '^[\s\v]*[-*•‣◦·][\s\v]')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\s\v]*$')]) AS n_ellipsis_lines
    FROM parts LEFT JOIN covered USING (doc_id)
), judged AS (
    SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           [rule FOR rule IN [
               CASE WHEN n_words > 1000000 THEN 'length' END,
               CASE WHEN word_chars / nullif(n_words, 0) NOT BETWEEN 2 AND 12 THEN 'word_length' END,
               CASE WHEN 10 * n_symbols > n_words THEN 'symbol_ratio' END,
               CASE WHEN n_words >= 50 AND 50 * n_stop_words < n_words THEN 'stop_word_ratio' END,
               CASE WHEN 5 * n_stutters > 2 * n_words THEN 'stutter_ratio' END,
               CASE WHEN 2 * n_dup_lines > n_lines THEN 'duplicate_line_ratio' END,
               CASE WHEN 10 * n_bullet_lines > 9 * n_lines THEN 'bullet_line_ratio' END,
               CASE WHEN n_words >= 50 AND 10 * n_ellipsis_lines > 3 * n_lines THEN 'ellipsis_line_ratio' END
           ] IF rule IS NOT NULL] AS broken_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND len(broken_rules) = 0 AS kept,
       n_stop_words, n_stutters, n_lines, n_bullet_lines, n_ellipsis_lines, broken_rules
FROM judged
"""

CONTAMINATION_REPORT = r"""
WITH all_texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
), texts AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS words FROM all_texts
), shingles AS (
    SELECT DISTINCT is_item, id, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS 4 PRECEDING) AS five
    FROM (SELECT is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    QUALIFY place >= 5
), items AS (
    SELECT id AS item_id, five, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
), pairs AS (
    SELECT id AS doc_id, item_id, count(*) / size AS containment
    FROM shingles JOIN items USING (five)
    WHERE NOT is_item
    GROUP BY id, item_id, size
    HAVING 5 * count(*) >= 4 * size
), found AS (
    SELECT doc_id, list(item_id ORDER BY item_id) AS ids, max(containment) AS highest FROM pairs GROUP BY doc_id
)
SELECT doc_id, ids IS NOT NULL AS contaminated, coalesce(ids, []) AS item_ids, coalesce(highest, 0) AS containment
FROM documents LEFT JOIN found USING (doc_id)
"""

SUBSTRING_REPORT = f"""
WITH numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents)
), windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM numbered
), judged AS (
    SELECT doc_id, word, place, len(ahead) = 13 AND min(doc_id) OVER (PARTITION BY ahead) < doc_id AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
