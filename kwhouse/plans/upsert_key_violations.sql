-- Charger rows with a null or repeated (charger_id, tenant) key.
WITH cp AS (SELECT * FROM charge_points QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1), ev AS (SELECT * FROM evses QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1), cps AS (
  SELECT cp.*, t.id AS source_system_id FROM cp JOIN source_systems t ON t.source_name = cp.source_system
  WHERE EXISTS (SELECT 1 FROM ev WHERE ev.charge_point_id = cp.id AND ev.source_system = cp.source_system)
),
charger_ok AS (
  SELECT * FROM cps WHERE name IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY name, source_system_id) = 1
),
charger_ids AS (SELECT id AS source_id, source_system_id, row_number() OVER (ORDER BY source_system_id, id) AS wid FROM charger_ok)
SELECT id AS source_id, source_system_id, name AS charger_id,
       CASE WHEN name IS NULL THEN 'null key' ELSE 'repeated key' END AS problem, copies
FROM (SELECT *, count(*) OVER (PARTITION BY name, source_system_id) AS copies FROM cps)
WHERE name IS NULL OR copies > 1
