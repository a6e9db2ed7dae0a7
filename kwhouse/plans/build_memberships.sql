-- User-to-group bridge resolved to warehouse ids.
WITH uu AS (SELECT u.*, t.id AS source_system_id FROM (SELECT * FROM user_accounts QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1) u JOIN source_systems t ON t.source_name = u.source_system),
user_ids AS (SELECT id AS source_id, source_system_id, row_number() OVER (ORDER BY source_system_id, id) AS wid FROM uu), gg AS (SELECT g.*, t.id AS source_system_id FROM (SELECT * FROM user_groups QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1) g JOIN source_systems t ON t.source_name = g.source_system),
group_ids AS (SELECT id AS source_id, source_system_id, row_number() OVER (ORDER BY source_system_id, id) AS wid FROM gg),
links AS (SELECT uu.id, uu.source_system_id, unnest(uu.userGroupIds) AS gid FROM uu)
SELECT DISTINCT ui.wid AS user_id, gi.wid AS user_group_id, l.source_system_id
FROM links l
JOIN user_ids ui ON ui.source_id = l.id AND ui.source_system_id = l.source_system_id
JOIN group_ids gi ON gi.source_id = l.gid AND gi.source_system_id = l.source_system_id
