"""SQL statements (DuckDB dialect) of what the delivery reports return, where no JSON parsing is needed."""

DELIVERY_LATENCY_REPORT_SQL = """
WITH d AS (SELECT date_trunc('hour', publish_time) AS hour,
                  (epoch_us(arrival_time) - epoch_us(publish_time)) / 1000.0 AS delay, delivery_attempt
           FROM stream_deliveries),
r AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY delay) AS rn,
             count(*) OVER (PARTITION BY hour) AS n FROM d)
SELECT hour, count(*) AS deliveries, count(*) FILTER (WHERE delivery_attempt > 1) AS redeliveries,
       min(delay) FILTER (WHERE rn >= ceil(0.50 * n)) AS p50_ms,
       min(delay) FILTER (WHERE rn >= ceil(0.95 * n)) AS p95_ms,
       min(delay) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99_ms, max(delay) AS max_ms
FROM r GROUP BY 1
"""

REDELIVERY_REPORT_SQL = """
SELECT payload, count(*) AS deliveries, count(DISTINCT message_id) AS message_ids,
       min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival,
       CASE WHEN count(DISTINCT message_id) = 1 THEN 'redelivered' ELSE 'republished' END AS kind
FROM stream_deliveries GROUP BY payload HAVING count(*) > 1
"""
