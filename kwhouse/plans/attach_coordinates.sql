-- Coordinates of each charger's location.
WITH cp AS (SELECT * FROM charge_points QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1), loc AS (SELECT * FROM locations QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1)
SELECT cp.id AS source_id, t.id AS source_system_id, cp.locationId AS location_source_id,
       CASE WHEN isnan(loc.geoposition.latitude) THEN NULL ELSE loc.geoposition.latitude END AS latitude, CASE WHEN isnan(loc.geoposition.longitude) THEN NULL ELSE loc.geoposition.longitude END AS longitude
FROM cp JOIN source_systems t ON t.source_name = cp.source_system LEFT JOIN loc ON loc.id = cp.locationId AND loc.source_system = cp.source_system
