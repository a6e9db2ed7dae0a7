-- One row per user and listed group id; users without groups keep one null row.
WITH u AS (SELECT * FROM user_accounts QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1)
SELECT u.id AS source_id, u.source_system, CAST(g.pos AS INTEGER) AS pos, g.gid AS group_source_id
FROM u LEFT JOIN LATERAL (
  SELECT unnest(generate_series(0, len(u.userGroupIds) - 1)) AS pos,
         unnest(u.userGroupIds) AS gid
) g ON true
