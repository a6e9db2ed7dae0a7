-- Socket rows with kW power, business key and three keys.
WITH cp AS (SELECT * FROM charge_points QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1), ev AS (SELECT * FROM evses QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1), cps AS (
  SELECT cp.*, t.id AS source_system_id FROM cp JOIN source_systems t ON t.source_name = cp.source_system
  WHERE EXISTS (SELECT 1 FROM ev WHERE ev.charge_point_id = cp.id AND ev.source_system = cp.source_system)
),
charger_ok AS (
  SELECT * FROM cps WHERE name IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY name, source_system_id) = 1
),
charger_ids AS (SELECT id AS source_id, source_system_id, row_number() OVER (ORDER BY source_system_id, id) AS wid FROM charger_ok), sk AS (
  SELECT ev.*, t.id AS source_system_id, cp.name AS charger_name,
         coalesce(cp.name, 'None') || '_' || coalesce(ev.physicalReference, 'None') AS socket_key
  FROM ev JOIN cp ON ev.charge_point_id = cp.id AND ev.source_system = cp.source_system
  JOIN source_systems t ON t.source_name = ev.source_system
),
c1 AS (SELECT lower(source_status) AS k, source_entity, max(id) AS id FROM status_codes
          WHERE dictionary = 'charger_socket_status' GROUP BY 1, 2), c2 AS (SELECT lower(source_status) AS k, source_entity, max(id) AS id FROM status_codes
          WHERE dictionary = 'charger_socket_hardware_status' GROUP BY 1, 2)
SELECT sk.socket_key AS socket_id, sk.source_system_id, sk.id AS source_id, sk.charge_point_id AS charge_point_source_id,
       ci.wid AS charger_id, upper(sk.currentType) AS type,
       CASE WHEN isnan(sk.powerOptions.maxPower) THEN NULL ELSE sk.powerOptions.maxPower / 1000.0 END AS max_power,
       sk.physicalReference AS physical_reference, c1.id AS status, c2.id AS status_hardware
FROM sk
LEFT JOIN charger_ids ci ON ci.source_id = sk.charge_point_id AND ci.source_system_id = sk.source_system_id
LEFT JOIN c1 ON c1.k = lower(sk.status) AND c1.source_entity = sk.source_system_id
LEFT JOIN c2 ON c2.k = lower(sk.hardwareStatus) AND c2.source_entity = sk.source_system_id
