-- Location rows with name and address picked by country.
SELECT l.id AS source_id, t.id AS source_system_id, coalesce(list_filter(l.name, lambda x: x.locale = country)[1], l.name[1]).translation AS local, coalesce(list_filter(l.address, lambda x: x.locale = country)[1], l.address[1]).translation AS address, l.country
FROM (SELECT * FROM locations QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1) l JOIN source_systems t ON t.source_name = l.source_system
