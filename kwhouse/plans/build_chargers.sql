-- Charger rows with socket summary, coordinates and five keys.
WITH cp AS (SELECT * FROM charge_points QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1), ev AS (SELECT * FROM evses QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1), loc AS (SELECT * FROM locations QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1), summ AS (
  SELECT charge_point_id, source_system, count(*) OVER (PARTITION BY charge_point_id, source_system) AS no_socket,
         upper(currentType) AS stype,
         CASE WHEN isnan(powerOptions.maxPower) THEN NULL ELSE powerOptions.maxPower / 1000.0 END AS max_power,
         row_number() OVER (PARTITION BY charge_point_id, source_system
           ORDER BY (powerOptions.maxPower IS NOT NULL AND NOT isnan(powerOptions.maxPower)) DESC,
                    CASE WHEN isnan(powerOptions.maxPower) THEN NULL ELSE powerOptions.maxPower END DESC NULLS LAST,
                    id ASC) AS rk
  FROM ev WHERE charge_point_id IS NOT NULL
  QUALIFY rk = 1
),
pl AS (SELECT p.id, t.id AS source_system_id FROM (SELECT * FROM partners QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1) p JOIN source_systems t ON t.source_name = p.source_system),
partner_ids AS (SELECT id AS source_id, source_system_id, row_number() OVER (ORDER BY source_system_id, id) AS wid FROM pl),
ll AS (SELECT l.id, t.id AS source_system_id FROM loc l JOIN source_systems t ON t.source_name = l.source_system),
location_ids AS (SELECT id AS source_id, source_system_id, row_number() OVER (ORDER BY source_system_id, id) AS wid FROM ll),
c1 AS (SELECT lower(source_status) AS k, source_entity, max(id) AS id FROM status_codes
          WHERE dictionary = 'charger_status' GROUP BY 1, 2), c2 AS (SELECT lower(source_status) AS k, source_entity, max(id) AS id FROM status_codes
          WHERE dictionary = 'charger_connection_status' GROUP BY 1, 2), c3 AS (SELECT lower(source_status) AS k, source_entity, max(id) AS id FROM status_codes
          WHERE dictionary = 'charger_hardware_status' GROUP BY 1, 2)
SELECT cp.name AS charger_id, t.id AS source_system_id, cp.id AS source_id, cp.type AS network,
       timezone('UTC', try_cast(cp.integratedAt AS TIMESTAMPTZ)) AS start_operation_date, s.stype AS type, s.max_power, s.no_socket,
       CASE WHEN isnan(loc.geoposition.latitude) THEN NULL ELSE loc.geoposition.latitude END AS latitude, CASE WHEN isnan(loc.geoposition.longitude) THEN NULL ELSE loc.geoposition.longitude END AS longitude,
       li.wid AS local, pi.wid AS partner, c1.id AS status, c2.id AS status_connectivity, c3.id AS status_hardware
FROM cp JOIN summ s ON s.charge_point_id = cp.id AND s.source_system = cp.source_system
JOIN source_systems t ON t.source_name = cp.source_system
LEFT JOIN loc ON loc.id = cp.locationId AND loc.source_system = cp.source_system
LEFT JOIN location_ids li ON li.source_id = cp.locationId AND li.source_system_id = t.id
LEFT JOIN partner_ids pi ON pi.source_id = cp.partner.id AND pi.source_system_id = t.id
LEFT JOIN c1 ON c1.k = lower(cp.status) AND c1.source_entity = t.id
LEFT JOIN c2 ON c2.k = lower(cp.networkStatus) AND c2.source_entity = t.id
LEFT JOIN c3 ON c3.k = lower(cp.hardwareStatus) AND c3.source_entity = t.id
