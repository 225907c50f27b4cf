"""Reference SQL for the detection jobs at their default parameters.

Plain SQL over the stored tables (registered as views under their names),
used by the tests to cross-check the DataFrame plans. Each statement derives
the same default instant as its job: the 30-second tick whose window holds
the most qualifying rows, earliest on ties.
"""


def peak_tick_sql(rows_sql: str, window: int, tick: int = 30) -> str:
    """A CTE chain ending in ``peak(as_of)``, for the rows selected by ``rows_sql``."""
    return f"""
    peak_rows AS ({rows_sql}),
    panes AS (
        SELECT CAST(floor(epoch_us(timestamp) / {tick * 1_000_000}) AS BIGINT) AS pane, count(*) AS n
        FROM peak_rows GROUP BY 1),
    ticks AS (
        SELECT pane + k AS t_pane, sum(n) AS n
        FROM panes, range(1, {window // tick + 1}) AS r(k) GROUP BY 1),
    peak AS (
        SELECT to_timestamp(t_pane * {tick}) AS as_of FROM ticks ORDER BY n DESC, t_pane ASC LIMIT 1)"""


def _window(col: str, window: int) -> str:
    return (f"{col} >= (SELECT as_of FROM peak) - INTERVAL {window} SECOND "
            f"AND {col} < (SELECT as_of FROM peak)")


FAILED_LOGIN = ("status_code IN (401, 403) AND (lower(uri) LIKE '%login%' OR lower(uri) LIKE '%auth%' "
                "OR lower(uri) LIKE '%signin%' OR lower(uri) LIKE '%password%')")

DETECT_BLOCK_RATE_SQL = f"""
WITH {peak_tick_sql("SELECT timestamp FROM waf_events WHERE action_taken = 'block'", 60)}
SELECT site_id, remote_addr AS source_ip, country_code AS source_country, count(*) AS event_count
FROM waf_events
WHERE action_taken = 'block' AND {_window("timestamp", 60)}
GROUP BY site_id, remote_addr, country_code
HAVING count(*) >= 50
ORDER BY event_count DESC, site_id NULLS FIRST, source_ip NULLS FIRST, source_country NULLS FIRST
LIMIT 50
"""

DETECT_BRUTE_FORCE_SQL = f"""
WITH {peak_tick_sql(f"SELECT timestamp FROM request_logs WHERE {FAILED_LOGIN}", 300)},
hits AS (SELECT * FROM request_logs WHERE {FAILED_LOGIN} AND {_window("timestamp", 300)})
SELECT site_id, remote_addr AS source_ip, country_code AS source_country, count(*) AS event_count,
       list_slice(list_sort(list(DISTINCT uri) FILTER (WHERE uri IS NOT NULL)), 1, 5) AS endpoints_targeted
FROM hits
GROUP BY site_id, remote_addr, country_code
HAVING count(*) >= 20
ORDER BY event_count DESC, site_id NULLS FIRST, source_ip NULLS FIRST, source_country NULLS FIRST
LIMIT 50
"""

DETECT_RULE_TAG_SQL = f"""
WITH {peak_tick_sql("SELECT timestamp FROM waf_events WHERE rule_tag = 'waf/sqli' AND anomaly_score >= 0", 300)}
SELECT site_id, remote_addr AS source_ip, country_code AS source_country, count(*) AS event_count,
       max(anomaly_score) AS max_score
FROM waf_events
WHERE rule_tag = 'waf/sqli' AND anomaly_score >= 0 AND {_window("timestamp", 300)}
GROUP BY site_id, remote_addr, country_code
ORDER BY max_score DESC, event_count DESC, site_id NULLS FIRST, source_ip NULLS FIRST, source_country NULLS FIRST
LIMIT 50
"""

DETECT_TRAFFIC_SPIKE_SQL = f"""
WITH {peak_tick_sql("SELECT timestamp FROM request_logs", 300)},
per_site AS (
    SELECT site_id,
           count(*) FILTER (WHERE timestamp >= (SELECT as_of FROM peak) - INTERVAL 300 SECOND) AS event_count,
           count(*) FILTER (WHERE timestamp < (SELECT as_of FROM peak) - INTERVAL 300 SECOND) AS previous
    FROM request_logs WHERE {_window("timestamp", 3600)}
    GROUP BY site_id)
SELECT site_id, event_count, previous / 12.0 AS baseline, event_count / greatest(previous / 12.0, 1.0) AS ratio
FROM per_site
WHERE event_count > 0 AND previous > 0 AND event_count / greatest(previous / 12.0, 1.0) >= 3.0
"""

DETECT_CROSS_SITE_IP_SQL = f"""
WITH {peak_tick_sql("SELECT timestamp FROM waf_events", 600)}
SELECT remote_addr AS source_ip, count(DISTINCT site_id) AS event_count, list_sort(list(DISTINCT site_id)) AS sites
FROM waf_events WHERE {_window("timestamp", 600)}
GROUP BY remote_addr
HAVING count(DISTINCT site_id) >= 2
ORDER BY event_count DESC, source_ip NULLS FIRST
LIMIT 25
"""

DETECT_CROSS_SITE_UA_SQL = f"""
WITH {peak_tick_sql("SELECT timestamp FROM request_logs WHERE octet_length(encode(user_agent)) > 10", 600)}
SELECT user_agent, substring(user_agent, 1, 256) AS agent_evidence, count(DISTINCT site_id) AS event_count,
       list_sort(list(DISTINCT site_id)) AS sites
FROM request_logs WHERE octet_length(encode(user_agent)) > 10 AND {_window("timestamp", 600)}
GROUP BY user_agent
HAVING count(DISTINCT site_id) >= 2
ORDER BY event_count DESC, user_agent
LIMIT 25
"""
