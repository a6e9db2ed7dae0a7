-- Groups of sessions that extend each other, found by following links step by step (DuckDB).
WITH RECURSIVE tenants AS (
  SELECT id AS source_system_id, source_name, time_zone FROM source_systems
),
versions AS (
  SELECT s.*, t.source_system_id, t.time_zone,
         try_cast(regexp_replace(s.startedAt, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS ws,
         try_cast(s.startedAt AS TIMESTAMPTZ) AS start_at, try_cast(s.stoppedAt AS TIMESTAMPTZ) AS stop_at,
         CASE WHEN isnan(s.energy) THEN NULL ELSE s.energy / 1000.0 END AS energy_kwh
  FROM charging_sessions s JOIN tenants t ON s.source_system = t.source_name
  QUALIFY row_number() OVER (
    PARTITION BY s.id, s.source_system
    ORDER BY try_cast(s.lastUpdatedAt AS TIMESTAMPTZ) DESC NULLS LAST,
             s.fetched_at DESC, s.page_no DESC, s.page_pos DESC) = 1
),
sessions AS (
  SELECT * FROM versions WHERE ws IS NOT NULL AND start_at IS NOT NULL
),
links AS (
  SELECT a.source_system_id, a.id AS a, b.id AS b
  FROM sessions a JOIN sessions b ON b.id = a.extendedBySessionId AND b.source_system_id = a.source_system_id
  WHERE a.id <> b.id
),
both_ways AS (
  SELECT * FROM links UNION SELECT source_system_id, b, a FROM links
),
reached AS (
  SELECT source_system_id, a AS id, a AS other FROM both_ways
  UNION
  SELECT r.source_system_id, r.id, l.b FROM reached r JOIN both_ways l ON l.source_system_id = r.source_system_id AND l.a = r.other
),
chains AS (
  SELECT source_system_id, id, min(other) AS chain FROM reached GROUP BY ALL
)
SELECT (list(s.id ORDER BY s.start_at, s.id))[1] AS first_session_id, c.source_system_id, count(*) AS sessions,
       timezone('UTC', min(s.start_at)) AS started_at, timezone('UTC', max(s.stop_at)) AS stopped_at,
       sum(s.energy_kwh) AS total_energy_kwh, sum((epoch_us(s.stop_at) - epoch_us(s.start_at)) / 60000000.0) AS total_duration_min
FROM chains c JOIN sessions s ON s.id = c.id AND s.source_system_id = c.source_system_id
GROUP BY c.source_system_id, c.chain
