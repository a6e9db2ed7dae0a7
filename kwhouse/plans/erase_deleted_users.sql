-- Rows that name each deleted account, counted in the feeds (DuckDB).
WITH accounts AS (
  SELECT u.id, t.id AS tenant, u.source_system, u.status, u.userGroupIds FROM user_accounts u JOIN source_systems t ON t.source_name = u.source_system
  QUALIFY row_number() OVER (PARTITION BY u.id, t.id ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1
),
links AS (
  SELECT DISTINCT a.id, a.source_system, g.id AS group_id
  FROM (SELECT id, source_system, unnest(userGroupIds) AS group_id FROM accounts) a
  JOIN user_groups g ON g.id = a.group_id AND g.source_system = a.source_system
),
cards AS (
  SELECT userId, source_system FROM authorizations WHERE try_cast(lastUpdatedAt AS TIMESTAMPTZ) > TIMESTAMPTZ '2022-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY try_cast(lastUpdatedAt AS TIMESTAMPTZ) DESC,
                             fetched_at DESC, page_no DESC, page_pos DESC) = 1
),
charges AS (
  SELECT userId, source_system, startedAt FROM charging_sessions WHERE try_cast(lastUpdatedAt AS TIMESTAMPTZ) > TIMESTAMPTZ '2022-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY try_cast(lastUpdatedAt AS TIMESTAMPTZ) DESC,
                             fetched_at DESC, page_no DESC, page_pos DESC) = 1
)
SELECT a.id AS source_id, tenant AS source_system_id,
       (SELECT count(*) FROM links l WHERE l.id = a.id AND l.source_system = a.source_system) AS memberships,
       (SELECT count(*) FROM cards c WHERE c.userId = a.id AND c.source_system = a.source_system) AS authorizations,
       (SELECT count(*) FROM charges c WHERE c.userId = a.id AND c.source_system = a.source_system
          AND try_cast(startedAt AS TIMESTAMPTZ) IS NOT NULL) AS sessions
FROM accounts a WHERE lower(a.status) = 'deleted'
