-- Finished sessions whose written start and stop dates differ.
WITH v AS (
  SELECT s.*, t.id AS source_system_id,
         try_cast(regexp_replace(s.startedAt, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS ws, try_cast(regexp_replace(s.stoppedAt, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS stop_wall
  FROM charging_sessions s JOIN source_systems t ON t.source_name = s.source_system
  QUALIFY row_number() OVER (PARTITION BY s.id, s.source_system
    ORDER BY try_cast(s.lastUpdatedAt AS TIMESTAMPTZ) DESC NULLS LAST, s.fetched_at DESC, s.page_no DESC, s.page_pos DESC) = 1
),
sess AS (SELECT * FROM v WHERE ws IS NOT NULL AND try_cast(startedAt AS TIMESTAMPTZ) IS NOT NULL)
SELECT id AS source_id, source_system_id, ws AS start_date, stop_wall AS end_date
FROM sess WHERE stop_wall IS NOT NULL AND CAST(ws AS DATE) <> CAST(stop_wall AS DATE)
