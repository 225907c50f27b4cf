"""Reference SQL for the report jobs at their default parameters.

The default report time is the hour boundary after the newest row of the
table being reported on.
"""

REQ_END = "(SELECT date_trunc('hour', max(timestamp)) + INTERVAL 1 HOUR FROM request_logs)"
WAF_END = "(SELECT date_trunc('hour', max(timestamp)) + INTERVAL 1 HOUR FROM waf_events)"


def _last(hours: int, end: str) -> str:
    return f"timestamp >= {end} - INTERVAL {hours} HOUR AND timestamp < {end}"


DASHBOARD_OVERVIEW_SQL = f"""
SELECT count(*) AS total_requests,
       count(*) FILTER (WHERE waf_score > 0) AS waf_hits,
       count(*) FILTER (WHERE waf_action = 'block') AS blocked,
       count(*) FILTER (WHERE status_code >= 500) AS server_errors,
       count(DISTINCT remote_addr) AS unique_ips
FROM request_logs WHERE {_last(24, REQ_END)}
"""

TOP_ATTACK_TYPES_SQL = f"""
SELECT rule_tag, count(*) AS events,
       CAST(row_number() OVER (ORDER BY count(*) DESC, rule_tag NULLS FIRST) AS INTEGER) AS rank
FROM waf_events WHERE {_last(24, WAF_END)}
GROUP BY rule_tag
ORDER BY events DESC, rule_tag NULLS FIRST
LIMIT 5
"""

TOP_ATTACKING_IPS_SQL = f"""
SELECT remote_addr, country_code, count(*) AS hits, max(anomaly_score) AS max_score,
       CAST(row_number() OVER (ORDER BY count(*) DESC, remote_addr NULLS FIRST, country_code NULLS FIRST)
            AS INTEGER) AS rank
FROM waf_events WHERE {_last(24, WAF_END)}
GROUP BY remote_addr, country_code
ORDER BY hits DESC, remote_addr NULLS FIRST, country_code NULLS FIRST
LIMIT 10
"""

ATTACK_TIMELINE_SQL = f"""
SELECT date_trunc('hour', timestamp) AS bucket, count(*) AS events,
       count(*) FILTER (WHERE severity = 'CRITICAL') AS critical,
       count(*) FILTER (WHERE severity IN ('HIGH', 'ERROR')) AS high
FROM waf_events WHERE {_last(24, WAF_END)}
GROUP BY 1 ORDER BY 1
"""

SITE_RISK_SQL = f"""
SELECT site_id, count(*) AS total_events,
       count(*) FILTER (WHERE severity IN ('CRITICAL', 'HIGH', 'ERROR')) AS high_events,
       max(timestamp) AS last_event,
       CASE WHEN count(*) FILTER (WHERE severity IN ('CRITICAL', 'HIGH', 'ERROR')) > 100 THEN 'CRITICAL'
            WHEN count(*) FILTER (WHERE severity IN ('CRITICAL', 'HIGH', 'ERROR')) > 20 THEN 'HIGH'
            WHEN count(*) FILTER (WHERE severity IN ('CRITICAL', 'HIGH', 'ERROR')) > 0 THEN 'MEDIUM'
            ELSE 'CLEAN' END AS risk
FROM waf_events WHERE {_last(24, WAF_END)}
GROUP BY site_id
ORDER BY high_events DESC, site_id
"""

HOURLY_ATTACK_ROLLUP_SQL = """
SELECT site_id, date_trunc('hour', timestamp) AS hour, severity, count(*) AS event_count
FROM waf_events GROUP BY 1, 2, 3
"""

DAILY_IP_ROLLUP_SQL = """
WITH ranked AS (
    SELECT *, CASE severity WHEN 'CRITICAL' THEN 8 WHEN 'ERROR' THEN 7 WHEN 'HIGH' THEN 6 WHEN 'MEDIUM' THEN 5
                            WHEN 'WARNING' THEN 4 WHEN 'NOTICE' THEN 3 WHEN 'LOW' THEN 2 WHEN 'INFO' THEN 1
                            ELSE 0 END AS sev_rank
    FROM waf_events)
SELECT site_id, CAST(timestamp AS DATE) AS day, remote_addr, count(*) AS hit_count,
       max(anomaly_score) AS max_score,
       arg_max(severity, (anomaly_score, sev_rank, severity)) AS worst_severity
FROM ranked GROUP BY 1, 2, 3
"""

INGEST_FRESHNESS_SQL = """
SELECT site_id, count(*) AS rows, max(timestamp) AS latest_event, max(ingested_at) AS latest_ingest,
       (epoch_us(max(ingested_at)) - epoch_us(max(timestamp))) / 1000000.0 AS lag_seconds
FROM request_logs GROUP BY site_id
"""

SEVERITY_BREAKDOWN_SQL = """
SELECT site_id, severity, count(*) AS events FROM waf_events
GROUP BY 1, 2 ORDER BY events DESC, site_id, severity
"""

RULE_HIT_REPORT_SQL = f"""
WITH site AS (SELECT site_id FROM waf_events GROUP BY site_id ORDER BY count(*) DESC, site_id LIMIT 1)
SELECT rule_id, rule_msg, rule_tag, count(*) AS hit_count, count(DISTINCT remote_addr) AS ip_count,
       max(anomaly_score) AS max_score
FROM waf_events
WHERE site_id = (SELECT site_id FROM site) AND {_last(14 * 24, WAF_END)}
GROUP BY 1, 2, 3
ORDER BY hit_count DESC, rule_id NULLS FIRST, rule_msg NULLS FIRST, rule_tag NULLS FIRST
LIMIT 30
"""
