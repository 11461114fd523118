"""Reference implementations of two corpus queries, in DuckDB SQL over the ``documents`` table.

These queries compare whole words instead of hashes and are not designed to scale. The tests validate
the Spark implementations against them.
"""

from cartlake.llm.columns import WORD_PATTERN
from cartlake.llm.quality_rules import STOP_WORDS

_WORDS_CTE = f"""
    docs AS MATERIALIZED (SELECT row_number() OVER () AS node, doc_id, coalesce(text, '') AS text FROM documents),
    words AS MATERIALIZED (
        SELECT node, unnest(listed) AS word, generate_subscripts(listed, 1) AS place
        FROM (SELECT node, regexp_extract_all(text, '{WORD_PATTERN}') AS listed FROM docs)
    )"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
    WITH RECURSIVE {_WORDS_CTE},
    shingles AS MATERIALIZED (
        SELECT DISTINCT node, translate(
            concat_ws(' ', word, lead(word, 1) OVER onwards, lead(word, 2) OVER onwards, lead(word, 3) OVER onwards),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS shingle
        FROM words
        WINDOW onwards AS (PARTITION BY node ORDER BY place)
        QUALIFY place = 1 OR lead(word, 3) OVER onwards IS NOT NULL
    ),
    sized AS (SELECT node, doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (node) GROUP BY ALL),
    shared AS (
        SELECT a.node AS one, b.node AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ),
    links AS MATERIALIZED (
        SELECT a.doc_id AS one, b.doc_id AS other
        FROM shared JOIN sized a ON a.node = shared.one JOIN sized b ON b.node = shared.other
        WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
    ),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM docs
        UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
    )
    SELECT doc_id, n_shingles, component_id
    FROM sized LEFT JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

QUALITY_ASSESSMENT_SQL = f"""
    WITH {_WORDS_CTE},
    windows AS MATERIALIZED (
        SELECT *, lead(word) OVER onwards AS next_word,
            if(lead(word, 7) OVER onwards IS NULL, NULL, string_agg(word, ' ') OVER onwards) AS eight_words
        FROM words
        WINDOW onwards AS (PARTITION BY node ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    ),
    twins AS (SELECT *, count(eight_words) OVER (PARTITION BY node, eight_words) > 1 AS starts_repeat FROM windows),
    covered AS (
        SELECT *, bool_or(starts_repeat) OVER (PARTITION BY node ORDER BY place ROWS 7 PRECEDING) AS in_repeat
        FROM twins
    ),
    by_word AS (
        SELECT node, doc_id, count(word) AS n_words,
            coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
            coalesce(sum(len(regexp_extract_all(word, '[#*$%&|<>]'))), 0)::BIGINT AS n_symbols,
            count(*) FILTER (lower(word) IN {tuple(sorted(STOP_WORDS))}) AS n_stop_words,
            count(*) FILTER (word = next_word) AS n_doubled_words,
            count(*) FILTER (in_repeat) AS n_repeat_words
        FROM docs LEFT JOIN covered USING (node) GROUP BY ALL
    ),
    lines AS (
        SELECT * FROM (SELECT node, unnest(string_split(text, chr(10))) AS line FROM docs)
        WHERE regexp_matches(line, '{WORD_PATTERN}')
    ),
    by_line AS (
        SELECT node, count(line) AS n_lines, count(line) - count(DISTINCT line) AS n_dup_lines,
            count(*) FILTER (regexp_matches(line, '^ *[-*•]')) AS n_bullet_lines,
            count(*) FILTER (regexp_matches(replace(line, chr(13), ''), '([.][.][.]|…) *$')) AS n_ellipsis_lines
        FROM docs LEFT JOIN lines USING (node) GROUP BY ALL
    ),
    judged AS (
        SELECT *, concat_ws(',',
            if(n_words < 20, 'too_short', NULL),
            if(100 * n_repeat_words > 30 * n_words, 'repeated_passages', NULL),
            if(word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words, 'word_length', NULL),
            if(n_symbols > 0.1 * n_words, 'symbols', NULL),
            if(n_stop_words < 0.02 * n_words, 'few_stop_words', NULL),
            if(n_doubled_words > 0.3 * n_words, 'doubled_words', NULL),
            if(n_dup_lines > 0.5 * n_lines, 'repeated_lines', NULL),
            if(n_words < 3 * n_lines, 'short_lines', NULL),
            if(n_bullet_lines > 0.9 * n_lines, 'bullet_lines', NULL),
            if(n_ellipsis_lines > 0.5 * n_lines, 'cut_off_lines', NULL)
        ) AS broken_rules
        FROM by_word JOIN by_line USING (node)
    )
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, broken_rules = '' AS kept, broken_rules
    FROM judged
"""
