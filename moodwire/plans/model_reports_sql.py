"""SQL statement (DuckDB dialect) of the rating agreement, with the lexicon scorer written in SQL."""

from moodwire.plans.result_reports_sql import NORMALIZED_LEXICON_SQL

_Q = "round(1000.0 * ({v}) / sqrt(({v}) * ({v}) + 15.0))"

SCORER_RATING_AGREEMENT_SQL = f"""
WITH lex AS ({NORMALIZED_LEXICON_SQL}),
lm AS (SELECT map(list(term), list(valence)) AS m FROM lex),
r AS (SELECT label, text, m,
             string_split_regex(lower(replace(regexp_replace(text, '<[^>]*>', '', 'g'), '’', '''')),
                                '[.!?\\n]+') AS sentences
      FROM message_ratings CROSS JOIN lm WHERE label IS NOT NULL),
v AS (SELECT label, text,
             list_transform(sentences, lambda s: coalesce(list_sum(list_transform(
               regexp_extract_all(s, '[\\p{{L}}_'']+'),
               lambda t: coalesce(map_extract(m, t)[1], 0))), 0)) AS vs
      FROM r),
s AS (SELECT label, text, {_Q.format(v="coalesce(list_sum(vs), 0)")} / 1000.0 AS score FROM v)
SELECT label, CAST(sign(score) AS INTEGER) AS predicted, count(*) AS ratings, count(DISTINCT text) AS texts
FROM s GROUP BY ALL
"""
