-- User-group dimension rows, last arrival per group and tenant.
SELECT g.id AS source_id, t.id AS source_system_id, g.name
FROM (SELECT * FROM user_groups QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1) g JOIN source_systems t ON t.source_name = g.source_system
