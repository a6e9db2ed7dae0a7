-- Metered energy per session and clock hour, the counter interpolated between readings (DuckDB).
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
multi AS (
  SELECT *, CAST(try_cast(regexp_replace(stoppedAt, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS DATE) AS stop_day FROM sessions
),
counter AS (
  SELECT r.id, m.source_system_id, m.time_zone, m.start_at, try_cast(r.timestamp AS TIMESTAMPTZ) AS read_at, r.energy
  FROM session_readings r JOIN multi m ON m.id = r.id AND m.source_system = r.source_system
  WHERE m.stop_day <> CAST(m.ws AS DATE) AND r.energy IS NOT NULL AND NOT isnan(r.energy)
    AND try_cast(r.timestamp AS TIMESTAMPTZ) > m.start_at
  QUALIFY row_number() OVER (PARTITION BY r.id, r.source_system, try_cast(r.timestamp AS TIMESTAMPTZ)
                             ORDER BY r.fetched_at DESC, r.page_no DESC, r.page_pos DESC) = 1
),
rises AS (
  SELECT *, epoch_us(coalesce(lag(read_at) OVER w, start_at)) AS a, epoch_us(read_at) AS b, energy - coalesce(lag(energy) OVER w, 0) AS rise
  FROM counter WINDOW w AS (PARTITION BY id, source_system_id ORDER BY read_at)
),
hours AS (
  SELECT *, a - a % 60000000 - minute(timezone(time_zone, make_timestamptz(a))) * 60000000 AS h0 FROM rises
),
parts AS (
  SELECT *, h0 + k * 3600000000 AS h FROM hours, LATERAL (SELECT unnest(generate_series(0, (b - 1 - h0) // 3600000000)) AS k)
)
SELECT id AS source_id, source_system_id, make_timestamp(h) AS hour_start,
       sum(rise * (least(b, h + 3600000000) - greatest(a, h)) / (b - a)) AS energy_kwh
FROM parts WHERE least(b, h + 3600000000) > greatest(a, h)
GROUP BY ALL
