"""Reference SQL for the ingest and fact-maintenance jobs that SQL can state."""

REQ_END = "(SELECT date_trunc('hour', max(timestamp)) + INTERVAL 1 HOUR FROM request_logs)"

CLASSIFY_REQUESTS_SQL = """
SELECT request_id, status_code, waf_score,
       CASE WHEN status_code = 403 AND waf_score = 0 THEN 5 ELSE waf_score END AS score,
       CASE WHEN status_code IN (403, 429, 503) THEN 'block' ELSE 'pass' END AS action,
       CASE WHEN status_code IN (403, 429, 503) THEN 'HIGH' ELSE 'LOW' END AS priority,
       CASE WHEN status_code = 403 OR (CASE WHEN status_code = 403 AND waf_score = 0 THEN 5 ELSE waf_score END) > 0
            THEN 'attack' ELSE 'normal' END AS label
FROM request_logs
"""

BACKFILL_LABELS_SQL = """
SELECT request_id, timestamp, waf_score, label AS label_before,
       CASE WHEN label = 'unknown' AND waf_score > 0 THEN 'attack'
            WHEN label = 'unknown' THEN 'normal' ELSE label END AS label
FROM request_logs
"""

_V4 = r"^((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])$"

MIGRATE_IPV6_ADDRESSES_SQL = f"""
SELECT 'request_logs' AS source_table, request_id AS row_id, remote_addr,
       CASE WHEN regexp_matches(remote_addr, '{_V4}') THEN '::ffff:' || remote_addr ELSE remote_addr END
           AS remote_addr_v6
FROM request_logs
UNION ALL
SELECT 'waf_events', event_id, remote_addr,
       CASE WHEN regexp_matches(remote_addr, '{_V4}') THEN '::ffff:' || remote_addr ELSE remote_addr END
FROM waf_events
"""

WRITE_PARTITIONED_FACTS_SQL = f"""
SELECT request_id, site_id, timestamp, remote_addr, uri, status_code, waf_score, label, ingested_at,
       CAST(timestamp AS DATE) AS dt
FROM request_logs
WHERE timestamp >= {REQ_END} - INTERVAL 1 DAY AND timestamp < {REQ_END}
"""

APPLY_RETENTION_SQL = f"""
SELECT 'request_logs' AS table_name,
       count(*) FILTER (WHERE timestamp + INTERVAL 365 DAY > {REQ_END}) AS kept_rows,
       count(*) FILTER (WHERE NOT (timestamp + INTERVAL 365 DAY > {REQ_END})) AS removed_rows
FROM request_logs
UNION ALL
SELECT 'waf_events', count(*) FILTER (WHERE timestamp + INTERVAL 2 YEAR > {REQ_END}),
       count(*) FILTER (WHERE NOT (timestamp + INTERVAL 2 YEAR > {REQ_END})) FROM waf_events
UNION ALL
SELECT 'ip_features', count(*) FILTER (WHERE hour_bucket + INTERVAL 90 DAY > {REQ_END}),
       count(*) FILTER (WHERE NOT (hour_bucket + INTERVAL 90 DAY > {REQ_END})) FROM ip_features
UNION ALL
SELECT 'ip_reputation', count(*) FILTER (WHERE date_trunc('day', computed_at) + INTERVAL 30 DAY > {REQ_END}),
       count(*) FILTER (WHERE NOT (date_trunc('day', computed_at) + INTERVAL 30 DAY > {REQ_END})) FROM ip_reputation
"""
