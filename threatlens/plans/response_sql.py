"""Reference SQL for the incident and blocklist jobs at their default parameters.

Block state is evaluated at the end of the stored request history.
"""

NOW = "(SELECT date_trunc('hour', max(timestamp)) + INTERVAL 1 HOUR FROM request_logs)"

ACTIVE_BLOCKS_SQL = f"""
WITH b AS (
    SELECT ip, source, expires_at,
           CASE WHEN expires_at IS NULL THEN 2592000
                ELSE CAST(floor((epoch_us(expires_at) - epoch_us({NOW})) / 1000000.0) AS BIGINT) END AS ttl_seconds
    FROM ip_blocklist
    WHERE is_active AND (expires_at IS NULL OR expires_at > {NOW}))
SELECT ip, ttl_seconds, source, expires_at FROM b WHERE ttl_seconds > 0
"""

EXPIRE_BLOCKS_SQL = f"""
SELECT ip, reason, source, incident_id, blocked_by, blocked_at, expires_at, unblocked_at,
       CASE WHEN is_active AND expires_at IS NOT NULL AND expires_at <= {NOW} THEN false ELSE is_active END
           AS is_active,
       coalesce(is_active AND expires_at IS NOT NULL AND expires_at <= {NOW}, false) AS expired_now
FROM ip_blocklist
"""

BLOCKLIST_SYNC_CHANGES_SQL = f"""
WITH sets AS (SELECT ip, 'set' AS op, ttl_seconds FROM ({ACTIVE_BLOCKS_SQL})),
deletes AS (
    SELECT DISTINCT ip, 'delete' AS op, CAST(NULL AS BIGINT) AS ttl_seconds FROM ip_blocklist
    WHERE (NOT is_active OR expires_at <= {NOW}) AND ip NOT IN (SELECT ip FROM sets)),
ops AS (SELECT * FROM sets UNION ALL SELECT * FROM deletes)
SELECT ip, op, ttl_seconds,
       count(*) FILTER (WHERE op = 'set') OVER () AS set_count,
       count(*) FILTER (WHERE op = 'delete') OVER () AS delete_count
FROM ops
"""

LIST_BLOCKS_SQL = """
SELECT ip, source, blocked_by, blocked_at, is_active,
       CASE WHEN source = 'AUTO' OR blocked_by IN ('correlation_engine', 'ml_worker') THEN 'auto' ELSE 'manual' END
           AS origin,
       row_number() OVER (ORDER BY blocked_at DESC, ip) AS position
FROM ip_blocklist WHERE is_active
"""

EXPORT_DENYLIST_SQL = f"""
WITH a AS (SELECT DISTINCT ip FROM ({ACTIVE_BLOCKS_SQL})),
body AS (SELECT CAST(row_number() OVER (ORDER BY ip) + 2 AS INTEGER) AS line_no, '    ' || ip || ' 1;' AS line FROM a)
SELECT 1 AS line_no, 'geo $is_blocked {{' AS line
UNION ALL SELECT 2, '    default 0;'
UNION ALL SELECT line_no, line FROM body
UNION ALL SELECT CAST((SELECT count(*) FROM a) + 3 AS INTEGER), '}}'
"""

REQUESTS_WHILE_BLOCKED_SQL = """
SELECT r.request_id, r.timestamp, r.remote_addr, r.site_id, r.status_code, b.blocked_at, b.expires_at
FROM request_logs r JOIN ip_blocklist b
  ON r.remote_addr = b.ip AND r.timestamp >= b.blocked_at AND (b.expires_at IS NULL OR r.timestamp < b.expires_at)
"""

AUTO_BLOCK_DECISIONS_SQL = """
SELECT id, source_ip,
       (confidence_score >= 75 AND source_ip IS NOT NULL AND source_ip <> '') AS auto_blocked,
       CASE WHEN confidence_score >= 75 AND source_ip IS NOT NULL AND source_ip <> ''
            THEN CASE WHEN severity = 'HIGH' THEN 3600 ELSE 86400 END END AS block_ttl_seconds,
       CASE WHEN confidence_score >= 75 AND source_ip IS NOT NULL AND source_ip <> ''
            THEN opened_at + to_seconds(CASE WHEN severity = 'HIGH' THEN 3600 ELSE 86400 END) END AS expires_at
FROM incidents
"""

INCIDENT_CONFIDENCE_SQL = """
WITH live AS (
    SELECT i.id, arg_max(r.anomaly_score, (r.computed_at, r.anomaly_score)) AS score
    FROM incidents i JOIN ip_reputation r
      ON r.ip = i.source_ip AND r.is_outlier AND NOT isnan(r.anomaly_score)
     AND r.computed_at <= i.opened_at AND r.computed_at > i.opened_at - INTERVAL 3600 SECOND
    GROUP BY i.id),
pts AS (
    SELECT i.id,
           CASE i.severity WHEN 'CRITICAL' THEN 35 WHEN 'HIGH' THEN 20 ELSE 0 END AS sev_points,
           CASE WHEN i.event_count >= 50 THEN 15 WHEN i.event_count >= 20 THEN 10 ELSE 0 END AS volume_points,
           CASE WHEN i.source_ip IS NULL OR l.score IS NULL THEN 0
                ELSE least(20, greatest(5, CAST(floor(20 * l.score) AS INTEGER))) END AS boost
    FROM incidents i LEFT JOIN live l ON l.id = i.id)
SELECT id, sev_points, volume_points, boost, least(100, 50 + sev_points + volume_points + boost) AS confidence,
       CASE WHEN least(100, 50 + sev_points + volume_points + boost) <= 39 THEN 'log'
            WHEN least(100, 50 + sev_points + volume_points + boost) <= 74 THEN 'alert' ELSE 'block' END AS band
FROM pts
"""

UPSERT_AUTO_BLOCKS_SQL = """
WITH d AS (
    SELECT id, source_ip AS ip, attack_type, confidence_score, opened_at,
           opened_at + to_seconds(CASE WHEN severity = 'HIGH' THEN 3600 ELSE 86400 END) AS expires_at,
           row_number() OVER (PARTITION BY source_ip ORDER BY opened_at DESC, id DESC) AS rn
    FROM incidents WHERE confidence_score >= 75 AND source_ip IS NOT NULL AND source_ip <> ''),
latest AS (SELECT * FROM d WHERE rn = 1)
SELECT coalesce(b.ip, l.ip) AS ip,
       CASE WHEN b.ip IS NOT NULL THEN b.reason
            ELSE 'Auto-blocked: ' || l.attack_type || ' | confidence=' || CAST(l.confidence_score AS VARCHAR) END
           AS reason,
       CASE WHEN b.ip IS NOT NULL THEN b.source ELSE 'auto' END AS source,
       CASE WHEN l.ip IS NOT NULL THEN l.id ELSE b.incident_id END AS incident_id,
       CASE WHEN b.ip IS NOT NULL THEN b.blocked_by ELSE 'correlation_engine' END AS blocked_by,
       CASE WHEN b.ip IS NOT NULL THEN b.blocked_at ELSE l.opened_at END AS blocked_at,
       CASE WHEN l.ip IS NOT NULL THEN l.expires_at ELSE b.expires_at END AS expires_at,
       CASE WHEN b.ip IS NOT NULL THEN b.unblocked_at END AS unblocked_at,
       CASE WHEN l.ip IS NOT NULL THEN true ELSE b.is_active END AS is_active
FROM ip_blocklist b FULL OUTER JOIN latest l ON b.ip = l.ip
"""

UPSERT_MANUAL_BLOCKS_SQL = """
WITH r AS (
    SELECT ip, reason, incident_id, actor, ts, action_id,
           CASE WHEN expires_hours IS NULL OR expires_hours = 0 THEN NULL
                ELSE ts + to_hours(expires_hours) END AS expires_at
    FROM analyst_actions WHERE kind = 'block_ip' AND ip IS NOT NULL AND ip <> ''),
per_ip AS (
    SELECT ip, arg_max({'v': reason}, (ts, action_id)).v AS reason,
           arg_max({'v': actor}, (ts, action_id)).v AS blocked_by,
           max(ts) AS blocked_at, arg_max({'v': expires_at}, (ts, action_id)).v AS expires_at,
           arg_min({'v': incident_id}, (ts, action_id)).v AS incident_id
    FROM r GROUP BY ip)
SELECT coalesce(b.ip, p.ip) AS ip,
       CASE WHEN p.ip IS NOT NULL THEN p.reason ELSE b.reason END AS reason,
       CASE WHEN b.ip IS NOT NULL THEN b.source ELSE 'manual' END AS source,
       CASE WHEN b.ip IS NOT NULL THEN b.incident_id ELSE p.incident_id END AS incident_id,
       CASE WHEN p.ip IS NOT NULL THEN p.blocked_by ELSE b.blocked_by END AS blocked_by,
       CASE WHEN p.ip IS NOT NULL THEN p.blocked_at ELSE b.blocked_at END AS blocked_at,
       CASE WHEN p.ip IS NOT NULL THEN p.expires_at ELSE b.expires_at END AS expires_at,
       CASE WHEN b.ip IS NOT NULL THEN b.unblocked_at END AS unblocked_at,
       CASE WHEN p.ip IS NOT NULL THEN true ELSE b.is_active END AS is_active
FROM ip_blocklist b FULL OUTER JOIN per_ip p ON b.ip = p.ip
"""

_VALID = "('OPEN', 'ACKNOWLEDGED', 'INVESTIGATING', 'RESOLVED', 'FALSE_POSITIVE')"

INCIDENT_TIMELINE_ENTRIES_SQL = f"""
WITH opened AS (
    SELECT i.id AS incident_id, 0 AS seq, 'opened' AS action, CAST(NULL AS BIGINT) AS action_id,
           CAST(NULL AS VARCHAR) AS from_status, 'OPEN' AS to_status, 'system' AS actor,
           'Auto-detected by rule: ' || coalesce(r.name, '') || ' | confidence=' || CAST(i.confidence_score AS VARCHAR)
               AS detail,
           i.opened_at AS created_at
    FROM incidents i LEFT JOIN alert_rules r ON r.id = i.rule_id),
ch AS (
    SELECT a.incident_id, a.action_id, a.actor, a.ts, a.status, i.status AS initial,
           row_number() OVER (PARTITION BY a.incident_id ORDER BY a.ts, a.action_id) AS seq
    FROM analyst_actions a JOIN incidents i ON i.id = a.incident_id
    WHERE a.kind = 'update_incident' AND a.status IN {_VALID})
SELECT * FROM opened
UNION ALL
SELECT incident_id, CAST(seq AS INTEGER), 'status_changed', action_id,
       coalesce(lag(status) OVER (PARTITION BY incident_id ORDER BY ts, action_id), initial), status, actor,
       'Status changed to ' || status, ts
FROM ch
"""

INVALID_STATUS_TRANSITIONS_SQL = f"""
SELECT incident_id, action_id, from_status, to_status, actor, created_at
FROM ({INCIDENT_TIMELINE_ENTRIES_SQL}) t
WHERE action = 'status_changed'
  AND (from_status, to_status) NOT IN (
      ('OPEN', 'ACKNOWLEDGED'), ('ACKNOWLEDGED', 'INVESTIGATING'), ('ACKNOWLEDGED', 'FALSE_POSITIVE'),
      ('INVESTIGATING', 'RESOLVED'), ('INVESTIGATING', 'FALSE_POSITIVE'))
"""

APPLY_INCIDENT_ACTIONS_SQL = f"""
WITH a AS (
    SELECT * FROM analyst_actions
    WHERE kind = 'update_incident' AND incident_id IS NOT NULL
      AND (status IS NULL OR status = '' OR status IN {_VALID})),
f AS (
    SELECT incident_id,
           arg_max(status, (ts, action_id)) FILTER (WHERE status IS NOT NULL AND status <> '') AS status,
           max(ts) FILTER (WHERE status = 'ACKNOWLEDGED') AS ack,
           max(ts) FILTER (WHERE status = 'RESOLVED') AS res,
           arg_max(assigned_to, (ts, action_id)) FILTER (WHERE assigned_to IS NOT NULL AND assigned_to <> '')
               AS assigned_to,
           count(*) FILTER (WHERE assigned_to IS NOT NULL AND assigned_to <> '') AS n_assign,
           arg_max(notes, (ts, action_id)) FILTER (WHERE notes IS NOT NULL) AS notes,
           count(*) FILTER (WHERE notes IS NOT NULL) AS n_notes,
           arg_max(resolution, (ts, action_id)) FILTER (WHERE resolution IS NOT NULL) AS resolution,
           count(*) FILTER (WHERE resolution IS NOT NULL) AS n_res,
           max(ts) FILTER (WHERE (status IS NOT NULL AND status <> '') OR (assigned_to IS NOT NULL AND assigned_to <> '')
                                 OR notes IS NOT NULL OR resolution IS NOT NULL) AS updated
    FROM a GROUP BY incident_id)
SELECT i.id, coalesce(f.status, i.status) AS status, coalesce(f.ack, i.acknowledged_at) AS acknowledged_at,
       coalesce(f.res, i.resolved_at) AS resolved_at,
       CASE WHEN f.n_assign > 0 THEN f.assigned_to ELSE i.assigned_to END AS assigned_to,
       CASE WHEN f.n_notes > 0 THEN f.notes ELSE i.notes END AS notes,
       CASE WHEN f.n_res > 0 THEN f.resolution ELSE i.resolution END AS resolution,
       coalesce(f.updated, i.updated_at) AS updated_at
FROM incidents i LEFT JOIN f ON f.incident_id = i.id
"""

LIST_INCIDENTS_PAGE_SQL = """
SELECT id, site_id, status, severity, opened_at,
       row_number() OVER (ORDER BY opened_at DESC, id) AS position,
       count(*) OVER () AS total,
       CAST(ceil(count(*) OVER () / 25.0) AS BIGINT) AS pages
FROM incidents
ORDER BY opened_at DESC, id
LIMIT 25
"""

SCOPE_TO_USER_SQL = """
WITH u AS (
    SELECT * FROM users WHERE is_active AND role <> 'admin' ORDER BY username LIMIT 1)
SELECT i.id, i.site_id, i.status FROM incidents i, u
WHERE list_contains(coalesce(u.site_access, []), i.site_id)
"""
