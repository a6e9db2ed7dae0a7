-- Partner dimension rows, last arrival per partner and tenant.
SELECT p.id AS source_id, t.id AS source_system_id, p.name, p.vatNo AS vat_number, p.contactPerson AS contact_person
FROM (SELECT * FROM partners QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1) p JOIN source_systems t ON t.source_name = p.source_system
