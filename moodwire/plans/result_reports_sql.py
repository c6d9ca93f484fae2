"""SQL statements (DuckDB dialect) of what each result-table report returns.

The statements read views named after the saved tables and serve as an
independent check of the DataFrame plans in :mod:`moodwire.plans.result_reports`.
"""

WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

CHANNEL_DAILY_SENTIMENT_SQL = """
SELECT channel, TRY_CAST(substr("timestamp", 1, 10) AS DATE) AS day,
       count(*) AS messages, avg(score) AS avg_score, avg(magnitude) AS avg_magnitude,
       count(*) FILTER (WHERE score < 0) AS negative, count(*) FILTER (WHERE score > 0) AS positive
FROM sentiment_output GROUP BY 1, 2
"""

CHANNEL_SENTIMENT_SUMMARY_SQL = """
SELECT channel, count(*) AS messages, avg(score) AS avg_score, min(score) AS min_score,
       max(score) AS max_score, sum(magnitude) AS total_magnitude,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(*) FILTER (WHERE regexp_full_match(text, '\\s*')) AS empty_texts
FROM sentiment_output GROUP BY 1
"""

HOURLY_ACTIVITY_PROFILE_SQL = """
SELECT CAST(isodow(TRY_CAST(substr("timestamp", 1, 10) AS DATE)) AS INTEGER) AS weekday,
       TRY_CAST(substr("timestamp", 12, 2) AS INTEGER) AS hour,
       count(*) AS messages, avg(score) AS avg_score
FROM sentiment_output GROUP BY 1, 2
"""

ROLLING_7DAY_CHANNEL_SENTIMENT_SQL = """
WITH d AS (
  SELECT channel, TRY_CAST(substr("timestamp", 1, 10) AS DATE) AS day, count(*) AS n, sum(score) AS s
  FROM sentiment_output GROUP BY 1, 2)
SELECT a.channel, a.day, sum(b.n) AS messages_7d, sum(b.s) / sum(b.n) AS avg_score_7d
FROM d a JOIN d b ON a.channel IS NOT DISTINCT FROM b.channel
 AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY 1, 2
"""

TOP_NEGATIVE_MESSAGES_SQL = """
WITH d AS (SELECT DISTINCT "timestamp", channel, text, score, magnitude FROM sentiment_output WHERE score < 0),
r AS (SELECT *, row_number() OVER (PARTITION BY channel
        ORDER BY score ASC, magnitude DESC, "timestamp" DESC, text ASC) AS rank FROM d)
SELECT channel, CAST(rank AS INTEGER) AS rank, "timestamp", text, score, magnitude FROM r WHERE rank <= 10
"""

MIXED_SENTIMENT_MESSAGES_SQL = """
SELECT "timestamp", channel, text, score, magnitude FROM sentiment_output
WHERE abs(score) <= 0.25 AND magnitude >= 1.0
"""

_WEEK = """(TRY_CAST(substr("timestamp", 1, 10) AS DATE)
            - CAST(isodow(TRY_CAST(substr("timestamp", 1, 10) AS DATE)) - 1 AS INTEGER))"""

WEEKLY_NEGATIVE_SHARE_SQL = f"""
SELECT channel, {_WEEK} AS week_start, count(*) AS messages,
       count(*) FILTER (WHERE score < 0) AS negative,
       count(*) FILTER (WHERE score < 0) / count(*) AS negative_share
FROM sentiment_output GROUP BY 1, 2
"""

SENTIMENT_SHIFT_ALERTS_SQL = f"""
WITH w AS (
  SELECT channel, {_WEEK} AS week_start, count(*) AS n, avg(score) AS avg_score
  FROM sentiment_output WHERE channel IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT a.channel, a.week_start, a.avg_score, b.avg_score AS prev_avg_score,
       b.avg_score - a.avg_score AS "drop"
FROM w a JOIN w b ON a.channel = b.channel AND b.week_start = a.week_start - 7
WHERE a.avg_score - b.avg_score <= -0.2
"""

CHANNEL_ACTIVITY_RANK_SQL = """
WITH m AS (SELECT substr("timestamp", 1, 7) AS month, channel, count(*) AS messages
           FROM sentiment_output GROUP BY 1, 2),
t AS (SELECT month, sum(messages) AS total FROM m GROUP BY 1)
SELECT m.month, m.channel, m.messages,
       CAST(dense_rank() OVER (PARTITION BY m.month ORDER BY m.messages DESC) AS INTEGER) AS rank,
       m.messages / t.total AS share
FROM m JOIN t USING (month) WHERE m.channel IS NOT NULL
"""

DAILY_VOLUME_CHANGE_SQL = """
WITH d AS (SELECT TRY_CAST(substr("timestamp", 1, 10) AS DATE) AS day, count(*) AS messages,
                  avg(score) AS avg_score FROM sentiment_output GROUP BY 1)
SELECT day, messages, avg_score, lag(day) OVER (ORDER BY day) AS prev_day,
       messages - lag(messages) OVER (ORDER BY day) AS volume_change,
       avg_score - lag(avg_score) OVER (ORDER BY day) AS score_change
FROM d
"""

CROSS_CHANNEL_DUPLICATE_TEXTS_SQL = f"""
SELECT trim(text, {WS}) AS text, count(DISTINCT channel) AS channels, count(*) AS rows,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM sentiment_output WHERE trim(text, {WS}) <> ''
GROUP BY 1 HAVING count(DISTINCT channel) >= 2
"""

NORMALIZED_LEXICON_SQL = f"""
WITH c AS (
  SELECT regexp_replace(regexp_replace(lower(trim(term, {WS})), '^:', ''), ':$', '') AS term,
         valence, updated_at FROM lexicon),
r AS (SELECT *, row_number() OVER (PARTITION BY term
        ORDER BY updated_at DESC, valence IS NULL, valence) AS rn FROM c WHERE term <> '')
SELECT term, CAST(valence AS INTEGER) AS valence FROM r WHERE rn = 1 AND valence IS NOT NULL
"""

EMOJI_USAGE_SQL = f"""
WITH lex AS ({NORMALIZED_LEXICON_SQL}),
rows AS (SELECT row_number() OVER () AS rid, channel,
                regexp_extract_all(lower(text), ':([a-z0-9_+\\-]+):', 1) AS names FROM sentiment_output),
u AS (SELECT rid, channel, unnest(names) AS name FROM rows),
per AS (SELECT rid, channel, name, count(*) AS n FROM u GROUP BY 1, 2, 3)
SELECT channel, name, sum(n) AS uses, count(*) AS messages, lex.valence
FROM per LEFT JOIN lex ON lex.term = per.name
GROUP BY channel, name, lex.valence
"""

LINK_DOMAINS_SQL = """
WITH rows AS (SELECT row_number() OVER () AS rid, channel,
                     regexp_extract_all(text, '<https?://([^/|:>]*)', 1) AS hosts FROM sentiment_output),
u AS (SELECT rid, channel, lower(unnest(hosts)) AS host FROM rows),
per AS (SELECT rid, channel, host, count(*) AS n FROM u GROUP BY 1, 2, 3)
SELECT channel, host, sum(n) AS links, count(*) AS messages FROM per GROUP BY 1, 2
"""

MESSAGE_LENGTH_HISTOGRAM_SQL = """
WITH l AS (SELECT channel, score, CAST(length(text) AS BIGINT) AS len FROM sentiment_output),
b AS (SELECT channel, score, len,
             CAST(CASE WHEN len = 0 THEN 0 ELSE
               (SELECT max(p) FROM (SELECT unnest(list_transform(range(0, 40), lambda i: (1::BIGINT << i))) AS p) q
                WHERE p <= len) END AS BIGINT) AS bucket FROM l)
SELECT channel, bucket, count(*) AS messages, avg(score) AS avg_score FROM b GROUP BY 1, 2
"""

_TOKENS = "regexp_extract_all(lower(replace(regexp_replace(text, '<[^>]*>', '', 'g'), '’', '''')), '[\\p{L}_'']+')"

TOP_TERMS_PER_CHANNEL_SQL = f"""
WITH t AS (SELECT channel, unnest({_TOKENS}) AS token FROM sentiment_output WHERE channel IS NOT NULL),
c AS (SELECT channel, token, count(*) AS occurrences FROM t GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY occurrences DESC, token ASC) AS rank FROM c)
SELECT channel, CAST(rank AS INTEGER) AS rank, token, occurrences FROM r WHERE rank <= 20
"""

LEXICON_COVERAGE_SQL = f"""
WITH lex AS ({NORMALIZED_LEXICON_SQL}),
rows AS (SELECT row_number() OVER () AS rid, channel, {_TOKENS} AS toks FROM sentiment_output),
per AS (SELECT rid, channel, len(toks) AS t,
               (SELECT count(*) FROM (SELECT unnest(toks) AS tok) x WHERE tok IN (SELECT term FROM lex)) AS f
        FROM rows)
SELECT channel, count(*) AS messages, count(*) FILTER (WHERE f > 0) AS covered,
       CAST(sum(t) AS BIGINT) AS tokens, CAST(sum(f) AS BIGINT) AS lexicon_tokens,
       count(*) FILTER (WHERE f > 0) / count(*) AS coverage
FROM per GROUP BY 1
"""

FORMAT_RESULT_SUMMARY_SQL = """
SELECT "timestamp", channel,
       'Sentiment for ''' || coalesce(text, 'null') || ''' is ' || printf('%.3f', round(score, 3) + 0.0)
       || ' with a magnitude of ' || printf('%.3f', round(magnitude, 3) + 0.0) AS line
FROM sentiment_output
"""
