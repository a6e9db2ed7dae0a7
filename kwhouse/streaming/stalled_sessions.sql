-- Open sessions without news for 24 hours: for each piece of news, the row that stood a day later (DuckDB).
WITH landed AS (
  SELECT c.id, t.id AS source_system_id, fetched_at, page_no, page_pos,
         try_cast(lastUpdatedAt AS TIMESTAMPTZ) AS stamp, try_cast(stoppedAt AS TIMESTAMPTZ) AS stopped,
         epoch_us(coalesce(try_cast(lastUpdatedAt AS TIMESTAMPTZ), TIMESTAMPTZ '1000-01-01 00:00:00+00')) AS version
  FROM charging_sessions c JOIN source_systems t ON t.source_name = c.source_system
),
before AS (
  SELECT *, max(version) OVER (PARTITION BY id, source_system_id ORDER BY fetched_at, page_no, page_pos
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known
  FROM landed
),
news AS (
  SELECT id, source_system_id, version, stamp, fetched_at + INTERVAL 24 HOUR AS due,
         lead(fetched_at) OVER (PARTITION BY id, source_system_id ORDER BY fetched_at, page_no, page_pos) AS next_news
  FROM before WHERE known IS NULL OR version > known
),
quiet AS (
  SELECT * FROM news
  WHERE (next_news IS NULL OR next_news > due) AND due <= (SELECT max(fetched_at) FROM charging_sessions)
),
standing AS (
  SELECT q.id, q.source_system_id, q.due, q.stamp, l.stopped
  FROM quiet q JOIN landed l ON l.id = q.id AND l.source_system_id = q.source_system_id
                            AND l.version = q.version AND l.fetched_at <= q.due
  QUALIFY row_number() OVER (PARTITION BY q.id, q.source_system_id, q.due
                             ORDER BY l.fetched_at DESC, l.page_no DESC, l.page_pos DESC) = 1
)
SELECT id AS source_id, source_system_id, due AS stalled_at, stamp AS last_update_date
FROM standing WHERE stopped IS NULL
