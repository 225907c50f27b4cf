"""Reference SQL for the enrichment, feature, model-summary and gate jobs at their defaults."""

REQ_END = "(SELECT date_trunc('hour', max(timestamp)) + INTERVAL 1 HOUR FROM request_logs)"
REP_END = "(SELECT date_trunc('hour', max(computed_at)) + INTERVAL 1 HOUR FROM ip_reputation)"
FEAT_END = "(SELECT max(computed_at) FROM ip_features)"

PENDING_GEO_IPS_SQL = f"""
SELECT remote_addr, count(*) AS rows FROM request_logs
WHERE timestamp >= {REQ_END} - INTERVAL 1 HOUR AND timestamp < {REQ_END}
  AND (country_code IS NULL OR country_code = '')
GROUP BY remote_addr
"""

IP_THREAT_PROFILE_SQL = f"""
WITH both_rows AS (
    SELECT remote_addr AS ip, site_id, timestamp, 1 AS is_req, CASE WHEN label = 'attack' THEN 1 ELSE 0 END AS is_attack,
           0 AS is_waf FROM request_logs
    UNION ALL
    SELECT remote_addr, site_id, timestamp, 0, 0, 1 FROM waf_events),
agg AS (
    SELECT ip, sum(is_req) AS requests, sum(is_attack) AS attack_requests, sum(is_waf) AS waf_events,
           count(DISTINCT site_id) AS sites, min(timestamp) AS first_seen, max(timestamp) AS last_seen
    FROM both_rows WHERE ip IS NOT NULL GROUP BY ip),
scores AS (
    SELECT ip, arg_max(anomaly_score, (computed_at, is_outlier, CASE WHEN isnan(anomaly_score) THEN -1e308
                                                                     ELSE anomaly_score END)) AS latest_score,
           arg_max(is_outlier, (computed_at, is_outlier, CASE WHEN isnan(anomaly_score) THEN -1e308
                                                              ELSE anomaly_score END)) AS is_outlier
    FROM ip_reputation WHERE computed_at <= {REQ_END} GROUP BY ip),
active AS (
    SELECT DISTINCT ip FROM ip_blocklist
    WHERE is_active AND (expires_at IS NULL OR floor((epoch_us(expires_at) - epoch_us({REQ_END})) / 1000000.0) > 0))
SELECT a.ip, a.requests, a.attack_requests, a.waf_events, a.sites, a.first_seen, a.last_seen,
       s.latest_score, s.is_outlier, (b.ip IS NOT NULL) AS blocked_now
FROM agg a LEFT JOIN scores s ON s.ip = a.ip LEFT JOIN active b ON b.ip = a.ip
"""

BUILD_IP_FEATURES_SQL = """
WITH r AS (SELECT *, date_trunc('hour', timestamp) + INTERVAL 1 HOUR AS hour_bucket FROM request_logs)
SELECT remote_addr AS ip, hour_bucket, count(*) AS request_count, count(*) / 60.0 AS request_rate,
       count(DISTINCT uri) AS unique_endpoints, count(*) FILTER (WHERE status_code >= 400) / count(*) AS error_rate,
       count(*) FILTER (WHERE waf_score > 0) / count(*) AS attack_pct, CAST(hour(hour_bucket) AS INTEGER) AS hour_of_day,
       count(DISTINCT user_agent) AS ua_count, hour_bucket AS computed_at
FROM r GROUP BY remote_addr, hour_bucket HAVING count(*) >= 5
"""

LATEST_IP_FEATURES_SQL = """
SELECT ip, hour_bucket, request_count, request_rate, unique_endpoints, error_rate, attack_pct, hour_of_day, ua_count,
       computed_at
FROM (SELECT *, row_number() OVER (PARTITION BY ip, hour_bucket
                                   ORDER BY computed_at DESC, request_count DESC, error_rate DESC, attack_pct DESC,
                                            request_rate DESC, unique_endpoints DESC, hour_of_day DESC, ua_count DESC) rn
      FROM ip_features)
WHERE rn = 1
"""

LATEST_IP_SCORES_SQL = """
SELECT ip, anomaly_score, is_outlier, computed_at
FROM (SELECT *, row_number() OVER (PARTITION BY ip ORDER BY computed_at DESC, is_outlier DESC,
                                   CASE WHEN isnan(anomaly_score) THEN -1e308 ELSE anomaly_score END DESC) rn
      FROM ip_reputation)
WHERE rn = 1
"""

ACTIVE_OUTLIERS_SQL = f"""
WITH live AS (
    SELECT ip, arg_max(computed_at, (computed_at, anomaly_score)) AS computed_at,
           arg_max(anomaly_score, (computed_at, anomaly_score)) AS raw
    FROM ip_reputation
    WHERE is_outlier AND NOT isnan(anomaly_score)
      AND computed_at > {REP_END} - INTERVAL 3600 SECOND AND computed_at <= {REP_END}
    GROUP BY ip)
SELECT ip, round_even(raw, 4) AS score,
       CAST(floor((epoch_us(computed_at) + 3600000000 - epoch_us({REP_END})) / 1000000.0) AS BIGINT) AS seconds_left,
       CASE WHEN raw > 0.7 THEN 'critical' WHEN raw > 0.5 THEN 'high' ELSE 'medium' END AS band,
       CAST(row_number() OVER (ORDER BY raw DESC, ip) AS INTEGER) AS rank
FROM live ORDER BY raw DESC, ip LIMIT 10
"""

MODEL_STATS_SQL = f"""
WITH w AS (SELECT * FROM ip_reputation
           WHERE computed_at >= {REP_END} - INTERVAL 2 HOUR AND computed_at <= {REP_END}),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ip ORDER BY computed_at DESC, is_outlier DESC,
                          CASE WHEN isnan(anomaly_score) THEN -1e308 ELSE anomaly_score END DESC) rn FROM w)
    WHERE rn = 1),
agg AS (
    SELECT max(computed_at) AS last_trained_at, count(*) AS ips_scored, count(*) FILTER (WHERE is_outlier) AS outliers,
           avg(anomaly_score) FILTER (WHERE NOT isnan(anomaly_score)) AS m,
           max(anomaly_score) FILTER (WHERE NOT isnan(anomaly_score)) AS x
    FROM latest)
SELECT last_trained_at, ips_scored, outliers, coalesce(round_even(m, 4), 0.0) AS mean_score,
       coalesce(round_even(x, 4), 0.0) AS max_score,
       round_even(100.0 * outliers / greatest(ips_scored, 1), 2) AS outlier_pct
FROM agg
"""

_LATEST_FEAT_48 = f"""
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ip, hour_bucket
                                 ORDER BY computed_at DESC, request_count DESC, error_rate DESC, attack_pct DESC,
                                          request_rate DESC, unique_endpoints DESC, hour_of_day DESC,
                                          ua_count DESC) rn
    FROM ip_features)
WHERE rn = 1 AND computed_at >= {FEAT_END} - INTERVAL 48 HOUR AND computed_at <= {FEAT_END}
"""

TRAINING_STATS_SQL = f"""
SELECT count(*) AS feature_rows, count(*) FILTER (WHERE attack_pct > 0) AS attack_rows,
       coalesce(round_even(100 * avg(attack_pct), 1), 0.0) AS mean_attack_pct
FROM ({_LATEST_FEAT_48})
"""

ANOMALY_TRAINING_SET_SQL = f"""
WITH v AS (
    SELECT ip, avg(request_rate) AS request_rate, avg(error_rate) AS error_rate,
           avg(unique_endpoints) AS unique_endpoints, avg(attack_pct) AS attack_pct, count(*) AS rows
    FROM ({_LATEST_FEAT_48}) GROUP BY ip)
SELECT * FROM v WHERE (SELECT count(*) FROM v) >= 50
"""

CHECK_VOLUME_SQL = """
SELECT count(*) AS rows, count(DISTINCT remote_addr) AS distinct_ips, count(DISTINCT label) AS distinct_labels,
       count(*) >= 200 AND count(DISTINCT remote_addr) >= 10 AND count(DISTINCT label) >= 2 AS passed
FROM request_logs
"""

_LATEST_FEAT_ALL = """
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ip, hour_bucket
                                 ORDER BY computed_at DESC, request_count DESC, error_rate DESC, attack_pct DESC,
                                          request_rate DESC, unique_endpoints DESC, hour_of_day DESC,
                                          ua_count DESC) rn
    FROM ip_features)
WHERE rn = 1
"""

CHECK_DISTRIBUTION_SQL = f"""
WITH m AS (
    SELECT count(request_rate) AS n, var_samp(request_rate) AS v, avg(request_rate) AS mu,
           avg(unique_endpoints) AS mean_endpoints
    FROM ({_LATEST_FEAT_ALL})),
c AS (
    SELECT avg(power(request_rate - (SELECT mu FROM m), 3)) AS m3, avg(power(request_rate - (SELECT mu FROM m), 4)) AS m4
    FROM ({_LATEST_FEAT_ALL}))
SELECT n, CASE WHEN n >= 2 AND v > 0 THEN v END AS variance,
       CASE WHEN n >= 2 AND v > 0 THEN m3 / power(v, 1.5) END AS skewness,
       CASE WHEN n >= 2 AND v > 0 THEN m4 / power(v, 2) END AS kurtosis,
       mean_endpoints,
       coalesce(n >= 2 AND v > 0 AND v > 0.0001 AND abs(m3 / power(v, 1.5)) > 0.01, false) AS passed
FROM m, c
"""

CHECK_DRIFT_SQL = f"""
WITH l AS ({_LATEST_FEAT_ALL}),
a AS (
    SELECT avg(request_rate) FILTER (WHERE hour_bucket = date_trunc('hour', {FEAT_END})) AS cur_mean,
           avg(request_rate) FILTER (WHERE hour_bucket = date_trunc('hour', {FEAT_END}) - INTERVAL 1 HOUR) AS prev_mean
    FROM l)
SELECT cur_mean, prev_mean,
       CASE WHEN cur_mean IS NOT NULL AND prev_mean IS NOT NULL AND prev_mean <> 0
            THEN abs(cur_mean - prev_mean) / prev_mean END AS drift,
       CASE WHEN cur_mean IS NOT NULL AND prev_mean IS NOT NULL AND prev_mean <> 0
            THEN abs(cur_mean - prev_mean) / prev_mean < 0.5 END AS passed
FROM a
"""

ROLLOUT_GUARD_SQL = """
WITH s AS (
    SELECT date_trunc('hour', min(timestamp) + (max(timestamp) - min(timestamp)) / 2) AS t FROM request_logs),
r AS (
    SELECT r.*, s.t FROM request_logs r, s
    WHERE r.timestamp >= s.t - INTERVAL 48 HOUR AND r.timestamp < s.t + INTERVAL 48 HOUR),
a AS (
    SELECT site_id,
           count(*) FILTER (WHERE timestamp >= t AND waf_action = 'block') / nullif(count(*) FILTER (WHERE timestamp >= t), 0)
               AS block_after,
           count(*) FILTER (WHERE timestamp < t AND status_code >= 500) / nullif(count(*) FILTER (WHERE timestamp < t), 0)
               AS err_before,
           count(*) FILTER (WHERE timestamp >= t AND status_code >= 500) / nullif(count(*) FILTER (WHERE timestamp >= t), 0)
               AS err_after,
           count(*) FILTER (WHERE timestamp >= t AND timestamp < t + INTERVAL 2 HOUR AND waf_action = 'block')
               / nullif(count(*) FILTER (WHERE timestamp >= t AND timestamp < t + INTERVAL 2 HOUR), 0) AS block_early,
           count(*) FILTER (WHERE timestamp >= t AND timestamp < t + INTERVAL 2 HOUR AND status_code >= 500)
               / nullif(count(*) FILTER (WHERE timestamp >= t AND timestamp < t + INTERVAL 2 HOUR), 0) AS err_early
    FROM r GROUP BY site_id)
SELECT *, coalesce(block_after < 0.005 AND err_after <= err_before, false) AS canary_pass,
       coalesce(block_early > 0.05, false) OR coalesce(err_early > err_before + 0.02, false) AS rollback
FROM a
"""
