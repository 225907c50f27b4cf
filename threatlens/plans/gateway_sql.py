"""Reference SQL for the gateway policy audits that SQL can state."""

_BOTS = ("googlebot", "bingbot", "slurp", "duckduckbot", "facebookexternalhit", "twitterbot", "linkedinbot",
         "uptimerobot", "statuscake", "prometheus-blackbox-exporter", "healthcheck")
_SCANNERS = ("sqlmap", "nikto", "nmap", "masscan", "zgrab", "dirbuster", "gobuster", "wfuzz", "hydra")


def _any(col: str, tokens) -> str:
    return "(" + " OR ".join(f"contains(lower({col}), '{t}')" for t in tokens) + ")"


_CLASS = (f"CASE WHEN user_agent IS NULL OR user_agent = '' THEN 'empty' WHEN {_any('user_agent', _SCANNERS)} "
          f"THEN 'scanner' WHEN {_any('user_agent', _BOTS)} THEN 'allowed_bot' ELSE 'other' END")

CLASSIFY_USER_AGENTS_SQL = f"""
SELECT user_agent, count(*) AS rows, coalesce({_any('user_agent', _BOTS)}, false) AS allowed_bot,
       coalesce({_any('user_agent', _SCANNERS)}, false) AS scanner, {_CLASS} AS agent_class
FROM request_logs GROUP BY user_agent
"""

AUDIT_REQUEST_POLICY_SQL = f"""
WITH r AS (
    SELECT request_id, timestamp, remote_addr, split_part(uri, '?', 1) AS path, method, {_CLASS} AS agent_class
    FROM request_logs),
c AS (
    SELECT *, agent_class IN ('scanner', 'empty') AS bad_agent,
           NOT coalesce(method IN ('GET', 'HEAD', 'POST', 'PUT', 'DELETE', 'PATCH', 'OPTIONS'), false) AS bad_method,
           regexp_matches(lower(path), '^/(login|signin|auth|admin/login|wp-login\\.php|api/v[0-9]+/auth)') AS login,
           regexp_matches(lower(path), '^/api/') AS api,
           regexp_matches(lower(path), '\\.(env|git|svn|htaccess|htpasswd|bak|sql|sh|py|rb|pl|php~|phtml)$') AS sensitive,
           regexp_matches(lower(path), '/(wp-admin|phpmyadmin|adminer|pma|phpinfo)') AS probe
    FROM r)
SELECT request_id, timestamp, remote_addr, path,
       CAST(CASE WHEN bad_agent THEN 403 WHEN bad_method THEN 405 WHEN login OR api THEN NULL
                 WHEN sensitive THEN 404 WHEN probe THEN 403 END AS INTEGER) AS policy_status,
       CASE WHEN bad_agent THEN 'bad_agent' WHEN bad_method THEN 'method' WHEN login OR api THEN NULL
            WHEN sensitive THEN 'sensitive_file' WHEN probe THEN 'admin_probe' END AS reason,
       CASE WHEN bad_agent OR bad_method THEN NULL WHEN login THEN 'login' WHEN api THEN 'api'
            WHEN sensitive OR probe THEN NULL ELSE 'global' END AS zone
FROM c
"""

AUDIT_LOGIN_QUOTAS_SQL = """
WITH r AS (
    SELECT request_id, timestamp, remote_addr,
           CASE WHEN method = 'POST' AND split_part(uri, '?', 1) = '/api/auth/token' THEN 'token'
                WHEN method = 'POST' AND split_part(uri, '?', 1) = '/api/auth/mfa/verify' THEN 'mfa_verify' END AS route,
           date_trunc('minute', timestamp) AS minute
    FROM request_logs),
n AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY remote_addr, route, minute ORDER BY timestamp, request_id)
                   AS INTEGER) AS attempt
    FROM r WHERE route IS NOT NULL)
SELECT request_id, timestamp, remote_addr, route, minute, attempt FROM n
WHERE attempt > CASE route WHEN 'token' THEN 5 ELSE 3 END
"""

AUDIT_CONCURRENCY_SQL = """
WITH ev AS (
    SELECT remote_addr, epoch_us(timestamp) - CAST(round(greatest(request_time_ms, 0) * 1000) AS BIGINT) AS t, 0 AS k, 1 AS d
    FROM request_logs
    UNION ALL
    SELECT remote_addr, epoch_us(timestamp), 1, -1 FROM request_logs),
run AS (
    SELECT remote_addr, t, k,
           sum(d) OVER (PARTITION BY remote_addr ORDER BY t, k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
    FROM ev)
SELECT remote_addr, max(running) AS peak, make_timestamp(arg_max(-t, (running, -t)) * -1) AS peak_at,
       max(running) > 50 AS over
FROM run WHERE k = 0 GROUP BY remote_addr
"""
