-- Warehouse socket id of each session (dimension: every built socket, ranked).
WITH cp AS (SELECT * FROM charge_points QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1), ev AS (SELECT * FROM evses QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1), sk AS (
  SELECT ev.*, t.id AS source_system_id, cp.name AS charger_name,
         coalesce(cp.name, 'None') || '_' || coalesce(ev.physicalReference, 'None') AS socket_key
  FROM ev JOIN cp ON ev.charge_point_id = cp.id AND ev.source_system = cp.source_system
  JOIN source_systems t ON t.source_name = ev.source_system
), all_socket_ids AS (SELECT id AS source_id, source_system_id, row_number() OVER (ORDER BY source_system_id, id) AS wid FROM sk),
v AS (
  SELECT s.*, t.id AS source_system_id FROM charging_sessions s JOIN source_systems t ON t.source_name = s.source_system
  QUALIFY row_number() OVER (PARTITION BY s.id, s.source_system
    ORDER BY try_cast(s.lastUpdatedAt AS TIMESTAMPTZ) DESC NULLS LAST, s.fetched_at DESC, s.page_no DESC, s.page_pos DESC) = 1
)
SELECT v.id AS source_id, v.source_system_id, v.evseId AS socket_source_id, a.wid AS socket_id
FROM v LEFT JOIN all_socket_ids a ON a.source_id = v.evseId AND a.source_system_id = v.source_system_id
