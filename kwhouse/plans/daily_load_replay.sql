-- Newest version of each session beside the one stored by daily incremental runs with a four-day lookback.
WITH f AS (
  SELECT *, try_cast(lastUpdatedAt AS TIMESTAMPTZ) AS u, CAST(timezone('UTC', fetched_at) AS DATE) AS d
  FROM charging_sessions
),
r AS (SELECT f.*, date_diff('day', (SELECT min(d) FROM f), f.d) + 1 AS run FROM f),
per_day AS (
  SELECT source_system, run, max(CASE WHEN u > TIMESTAMPTZ '2022-01-01 00:00:00+00' THEN u END) AS day_max
  FROM r GROUP BY 1, 2
),
runs AS (
  SELECT source_system, run,
         coalesce(max(day_max) OVER (PARTITION BY source_system ORDER BY run
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 96 HOUR,
                  TIMESTAMPTZ '2022-01-01 00:00:00+00') AS resume_at
  FROM per_day
),
seen AS (
  SELECT r.*, r.u > runs.resume_at AS loaded
  FROM r JOIN runs ON runs.source_system = r.source_system AND runs.run = r.run
  WHERE r.u IS NOT NULL
),
newest AS (
  SELECT * FROM seen
  QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY u DESC, fetched_at DESC, page_no DESC, page_pos DESC) = 1
),
stored AS (
  SELECT * FROM seen WHERE loaded
  QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY u DESC, fetched_at DESC, page_no DESC, page_pos DESC) = 1
)
SELECT n.id AS source_id, t.id AS source_system_id, n.status AS newest_status,
       timezone('UTC', n.u) AS newest_update_date, NOT n.loaded AS missed,
       s.status AS stored_status, timezone('UTC', s.u) AS stored_update_date
FROM newest n JOIN source_systems t ON t.source_name = n.source_system
LEFT JOIN stored s ON s.id IS NOT DISTINCT FROM n.id AND s.source_system = n.source_system
