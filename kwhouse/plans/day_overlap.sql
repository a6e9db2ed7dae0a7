-- Minutes of each session on its first calendar day, half-even to 2 places.
WITH v AS (
  SELECT s.*, t.id AS source_system_id,
         try_cast(regexp_replace(s.startedAt, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS ws, try_cast(regexp_replace(s.stoppedAt, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS stop_wall
  FROM charging_sessions s JOIN source_systems t ON t.source_name = s.source_system
  QUALIFY row_number() OVER (PARTITION BY s.id, s.source_system
    ORDER BY try_cast(s.lastUpdatedAt AS TIMESTAMPTZ) DESC NULLS LAST, s.fetched_at DESC, s.page_no DESC, s.page_pos DESC) = 1
),
sess AS (SELECT * FROM v WHERE ws IS NOT NULL AND try_cast(startedAt AS TIMESTAMPTZ) IS NOT NULL),
m AS (SELECT *, epoch_us(least(CAST(CAST(ws AS DATE) + 1 AS TIMESTAMP), coalesce(stop_wall, ws))) - epoch_us(ws) AS micros FROM sess),
q AS (SELECT *, CAST(floor(micros / 600000.0) AS BIGINT) AS q FROM m)
SELECT id AS source_id, source_system_id,
       (q + CASE WHEN 2 * (micros - q * 600000) > 600000 THEN 1
                 WHEN 2 * (micros - q * 600000) = 600000 THEN (q & 1) ELSE 0 END) / 100.0 AS first_day_min
FROM q
