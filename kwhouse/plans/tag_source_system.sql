-- Location rows stamped with their tenant's warehouse id.
SELECT l.id, l.source_system, t.id AS source_system_id, l.page_no, l.page_pos
FROM locations l JOIN source_systems t ON t.source_name = l.source_system
