"""SQL statements (DuckDB dialect) of what export reports return, using DuckDB JSON functions."""

CHANNEL_DIRECTORY_SQL = """
WITH ok AS (
  SELECT response_id, export_run_id, team_id, fetched_at, CAST(body AS JSON) AS j
  FROM channel_list_responses WHERE json_valid(body)),
s AS (SELECT * FROM ok WHERE json_extract(j, '$.ok') = CAST('true' AS JSON)
                         AND json_type(j, '$.channels') = 'ARRAY'),
c AS (SELECT response_id, export_run_id, team_id, fetched_at,
             unnest(json_extract(j, '$.channels[*]')) AS c,
             json_extract_string(j, '$.response_metadata.next_cursor') AS cur FROM s)
SELECT response_id, export_run_id, team_id, fetched_at, c ->> 'id' AS channel_id, c ->> 'name' AS name,
       TRY_CAST(c ->> 'is_archived' AS BOOLEAN) AS is_archived, coalesce(length(cur) > 0, false) AS has_more
FROM c WHERE json_type(c) = 'OBJECT'
"""

CHANNEL_NAME_HISTORY_SQL = f"""
WITH d AS ({CHANNEL_DIRECTORY_SQL}),
o AS (SELECT DISTINCT team_id, channel_id, name, is_archived, fetched_at AS seen FROM d),
w AS (SELECT *, lag(name) OVER p AS pn, lag(is_archived) OVER p AS pa, row_number() OVER p AS rn
      FROM o WINDOW p AS (PARTITION BY team_id, channel_id ORDER BY seen)),
s AS (SELECT * FROM w WHERE rn = 1 OR pn IS DISTINCT FROM name OR pa IS DISTINCT FROM is_archived)
SELECT team_id, channel_id, name, is_archived, seen AS valid_from,
       lead(seen) OVER (PARTITION BY team_id, channel_id ORDER BY seen) AS valid_to
FROM s
"""

EXPORT_ERROR_REPORT_SQL = """
WITH r AS (
  SELECT 'list' AS kind, export_run_id, team_id, body, CAST(NULL AS VARCHAR) AS cid, 'channels' AS f
  FROM channel_list_responses
  UNION ALL
  SELECT 'history', export_run_id, team_id, body, channel_id, 'messages' FROM history_responses),
e AS (
  SELECT kind, export_run_id, team_id, cid,
         CASE WHEN NOT json_valid(body) THEN 'unparseable'
              WHEN json_extract(body, '$.ok') = CAST('false' AS JSON)
                THEN coalesce(json_extract_string(body, '$.error'), 'unknown')
              WHEN coalesce(json_type(body, '$.' || f), '') <> 'ARRAY' THEN 'missing_array'
         END AS error
  FROM r)
SELECT kind, export_run_id, team_id, error, count(*) AS responses, count(DISTINCT cid) AS channels
FROM e WHERE error IS NOT NULL GROUP BY ALL
"""
