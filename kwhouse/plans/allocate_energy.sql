-- Energy of each day row: metered, else the session total on day 1, else 0.
WITH v AS (
  SELECT s.*, t.id AS source_system_id,
         try_cast(s.startedAt AS TIMESTAMPTZ) AS si, try_cast(s.stoppedAt AS TIMESTAMPTZ) AS so,
         try_cast(regexp_replace(s.startedAt, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS ws, try_cast(regexp_replace(s.stoppedAt, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS stop_wall,
         timezone('UTC', try_cast(s.lastUpdatedAt AS TIMESTAMPTZ)) AS last_update_date
  FROM charging_sessions s JOIN source_systems t ON t.source_name = s.source_system
  QUALIFY row_number() OVER (PARTITION BY s.id, s.source_system
    ORDER BY try_cast(s.lastUpdatedAt AS TIMESTAMPTZ) DESC NULLS LAST, s.fetched_at DESC, s.page_no DESC, s.page_pos DESC) = 1
),
sess AS (SELECT *, coalesce(stop_wall, ws) AS we FROM v WHERE ws IS NOT NULL AND si IS NOT NULL), days AS (
  SELECT s.*, k + 1 AS n, CAST(CAST(s.ws AS DATE) + CAST(k AS INTEGER) AS DATE) AS id_day,
         date_diff('day', CAST(s.ws AS DATE), CAST(s.we AS DATE)) + 1 AS session_days
  FROM sess s,
       LATERAL (SELECT unnest(generate_series(0, date_diff('day', CAST(s.ws AS DATE), CAST(s.we AS DATE)))) AS k)
  WHERE CAST(s.we AS DATE) >= CAST(s.ws AS DATE)
),
seg AS (
  SELECT *, greatest(CAST(id_day AS TIMESTAMP), ws) AS seg_start, least(CAST(id_day + 1 AS TIMESTAMP), we) AS seg_end
  FROM days
),
mins AS (
  SELECT *, epoch_us(seg_end) - epoch_us(seg_start) AS micros,
         CAST(floor((epoch_us(seg_end) - epoch_us(seg_start)) / 600000.0) AS BIGINT) AS q
  FROM seg
), multi AS (SELECT id, source_system FROM sess WHERE stop_wall IS NOT NULL AND CAST(ws AS DATE) <> CAST(stop_wall AS DATE)),
readings AS (
  SELECT r.*, try_cast(r.timestamp AS TIMESTAMPTZ) AS rt, CAST(try_cast(regexp_replace(r.timestamp, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS DATE) AS reading_date
  FROM session_readings r SEMI JOIN multi m ON r.id = m.id AND r.source_system = m.source_system
),
last_per_day AS (
  SELECT * FROM readings WHERE rt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, source_system, reading_date
                             ORDER BY rt DESC, fetched_at DESC, page_no DESC, page_pos DESC) = 1
),
deltas AS (
  SELECT id, source_system, reading_date, row_number() OVER w AS m, energy - coalesce(lag(energy) OVER w, 0.0) AS delta
  FROM last_per_day WINDOW w AS (PARTITION BY id, source_system ORDER BY reading_date)
)
SELECT printf('%d_%02d', d.id, d.n) AS sub_session_id, d.source_system_id,
       CASE WHEN e.delta IS NOT NULL THEN e.delta WHEN d.n = 1 THEN CASE WHEN isnan(d.energy / 1000.0) THEN NULL ELSE d.energy / 1000.0 END ELSE 0.0 END AS total_energy_kwh
FROM mins d LEFT JOIN deltas e ON e.id = d.id AND e.source_system = d.source_system AND e.m = d.n
