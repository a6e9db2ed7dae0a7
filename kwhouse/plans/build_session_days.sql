-- Minutes and energy per session and calendar day (DuckDB), metered energy aligned by ordinal.
WITH tenants AS (
  SELECT id AS source_system_id, source_name FROM source_systems
),
versions AS (
  SELECT s.*, t.source_system_id,
         timezone('UTC', try_cast(s.lastUpdatedAt AS TIMESTAMPTZ)) AS last_update_date,
         try_cast(regexp_replace(s.startedAt, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS ws,
         try_cast(regexp_replace(s.stoppedAt, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS stop_wall
  FROM charging_sessions s JOIN tenants t ON s.source_system = t.source_name
  QUALIFY row_number() OVER (
    PARTITION BY s.id, s.source_system
    ORDER BY try_cast(s.lastUpdatedAt AS TIMESTAMPTZ) DESC NULLS LAST,
             s.fetched_at DESC, s.page_no DESC, s.page_pos DESC) = 1
),
sessions AS (
  SELECT *, coalesce(stop_wall, ws) AS we FROM versions
  WHERE ws IS NOT NULL AND try_cast(startedAt AS TIMESTAMPTZ) IS NOT NULL
),
serial AS (
  SELECT id AS source_id, source_system_id,
         row_number() OVER (ORDER BY source_system_id, id) AS session_serial_id
  FROM sessions WHERE last_update_date > TIMESTAMP '2022-01-01 00:00:00'
),
days AS (
  SELECT s.*, k + 1 AS n, CAST(CAST(s.ws AS DATE) + CAST(k AS INTEGER) AS DATE) AS id_day,
         date_diff('day', CAST(s.ws AS DATE), CAST(s.we AS DATE)) + 1 AS session_days
  FROM sessions s,
       LATERAL (SELECT unnest(generate_series(0, date_diff('day', CAST(s.ws AS DATE), CAST(s.we AS DATE)))) AS k)
  WHERE CAST(s.we AS DATE) >= CAST(s.ws AS DATE)
),
segments AS (
  SELECT *,
         epoch_us(least(CAST(id_day + 1 AS TIMESTAMP), we)) - epoch_us(greatest(CAST(id_day AS TIMESTAMP), ws)) AS micros
  FROM days
),
minutes AS (
  SELECT *, CAST(floor(micros / 600000.0) AS BIGINT) AS q FROM segments
),
multi AS (
  SELECT id, source_system FROM sessions
  WHERE stop_wall IS NOT NULL AND CAST(ws AS DATE) <> CAST(stop_wall AS DATE)
),
readings AS (
  SELECT r.*, try_cast(r.timestamp AS TIMESTAMPTZ) AS reading_time,
         CAST(try_cast(regexp_replace(r.timestamp, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS DATE) AS reading_date
  FROM session_readings r SEMI JOIN multi m ON r.id = m.id AND r.source_system = m.source_system
),
last_per_day AS (
  SELECT * FROM readings WHERE reading_time IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY id, source_system, reading_date
    ORDER BY reading_time DESC, fetched_at DESC, page_no DESC, page_pos DESC) = 1
),
deltas AS (
  SELECT id, source_system, reading_date,
         row_number() OVER w AS m,
         energy - coalesce(lag(energy) OVER w, 0.0) AS delta
  FROM last_per_day
  WINDOW w AS (PARTITION BY id, source_system ORDER BY reading_date)
)
SELECT
  printf('%d_%02d', d.id, d.n) AS sub_session_id,
  d.source_system_id,
  d.id AS session_id,
  sr.session_serial_id,
  d.id_day,
  (d.q + CASE WHEN 2 * (d.micros - d.q * 600000) > 600000 THEN 1
              WHEN 2 * (d.micros - d.q * 600000) = 600000 THEN (d.q & 1)
              ELSE 0 END) / 100.0 AS total_duration_min,
  CASE WHEN e.delta IS NOT NULL THEN e.delta
       WHEN d.n = 1 THEN CASE WHEN isnan(d.energy / 1000.0) THEN NULL ELSE d.energy / 1000.0 END
       ELSE 0.0 END AS total_energy_kwh,
  d.session_days,
  d.status,
  d.authorizationId AS authorization_id,
  strftime(d.ws, '%H') || ':00' AS start_hour,
  CASE WHEN isnan(d.totalAmount.withoutTax) THEN NULL ELSE d.totalAmount.withoutTax END AS total_price_without_taxes,
  d.last_update_date
FROM minutes d
LEFT JOIN deltas e ON e.id = d.id AND e.source_system = d.source_system AND e.m = d.n
LEFT JOIN serial sr ON sr.source_id = d.id AND sr.source_system_id = d.source_system_id
