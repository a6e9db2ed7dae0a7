-- Outage records with their warehouse socket id; unknown sockets dropped.
WITH cp AS (SELECT * FROM charge_points QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1), ev AS (SELECT * FROM evses QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1), sk AS (
  SELECT ev.*, t.id AS source_system_id, cp.name AS charger_name,
         coalesce(cp.name, 'None') || '_' || coalesce(ev.physicalReference, 'None') AS socket_key
  FROM ev JOIN cp ON ev.charge_point_id = cp.id AND ev.source_system = cp.source_system
  JOIN source_systems t ON t.source_name = ev.source_system
), all_socket_ids AS (SELECT id AS source_id, source_system_id, row_number() OVER (ORDER BY source_system_id, id) AS wid FROM sk)
SELECT d.id, d.source_system, a.wid AS socket_id, d.page_no, d.page_pos
FROM downtime_events d JOIN source_systems t ON t.source_name = d.source_system
JOIN all_socket_ids a ON a.source_id = d.evseId AND a.source_system_id = t.id
