-- One row per session and calendar day, clipped, with minutes.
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
)
SELECT printf('%d_%02d', id, n) AS sub_session_id, source_system_id, id AS session_id, n, id_day,
       seg_start AS day_segment_start, seg_end AS day_segment_end, (q + CASE WHEN 2 * (micros - q * 600000) > 600000 THEN 1
            WHEN 2 * (micros - q * 600000) = 600000 THEN (q & 1) ELSE 0 END) / 100.0 AS total_duration_min
FROM mins
