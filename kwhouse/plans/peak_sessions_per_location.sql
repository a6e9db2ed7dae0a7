-- Most sessions at once per location and local day: at each start, the sessions running are counted (DuckDB).
WITH tenants AS (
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
ev AS (
  SELECT * FROM evses
  QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1
),
cp AS (
  SELECT * FROM charge_points
  QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1
),
spans AS (
  SELECT cp.locationId AS location_source_id, s.source_system_id, s.time_zone, start_at, stop_at
  FROM sessions s JOIN ev ON ev.id = s.evseId AND ev.source_system = s.source_system
  JOIN cp ON cp.id = ev.charge_point_id AND cp.source_system = ev.source_system
  WHERE cp.locationId IS NOT NULL AND stop_at > start_at
),
days AS (
  SELECT *, CAST(timezone(time_zone, start_at) AS DATE) + CAST(k AS INTEGER) AS id_day
  FROM spans, LATERAL (SELECT unnest(generate_series(0, date_diff('day', CAST(timezone(time_zone, start_at) AS DATE),
                                                                  CAST(timezone(time_zone, stop_at) AS DATE)))) AS k)
),
parts AS (
  SELECT location_source_id, source_system_id, CAST(id_day AS DATE) AS id_day,
         greatest(start_at, timezone(time_zone, CAST(id_day AS TIMESTAMP))) AS from_at,
         least(stop_at, timezone(time_zone, CAST(id_day + 1 AS TIMESTAMP))) AS to_at
  FROM days
),
running AS (
  SELECT a.location_source_id, a.source_system_id, a.id_day, a.from_at, count(*) AS n
  FROM (SELECT DISTINCT location_source_id, source_system_id, id_day, from_at FROM parts WHERE from_at < to_at) a
  JOIN parts b ON b.location_source_id = a.location_source_id AND b.source_system_id = a.source_system_id
              AND b.id_day = a.id_day AND b.from_at <= a.from_at AND b.to_at > a.from_at
  GROUP BY ALL
)
SELECT location_source_id, source_system_id, id_day, n AS peak_sessions, timezone('UTC', from_at) AS peak_at
FROM running
QUALIFY row_number() OVER (PARTITION BY location_source_id, source_system_id, id_day ORDER BY n DESC, from_at) = 1
