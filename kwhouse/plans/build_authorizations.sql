-- Latest state of each authorization with charger, socket and user keys.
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
), socket_ok AS (SELECT * FROM sk QUALIFY count(*) OVER (PARTITION BY socket_key, source_system_id) = 1),
socket_ids AS (SELECT id AS source_id, source_system_id, row_number() OVER (ORDER BY source_system_id, id) AS wid FROM socket_ok), uu AS (SELECT u.*, t.id AS source_system_id FROM (SELECT * FROM user_accounts QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1) u JOIN source_systems t ON t.source_name = u.source_system),
user_ids AS (SELECT id AS source_id, source_system_id, row_number() OVER (ORDER BY source_system_id, id) AS wid FROM uu),
a AS (
  SELECT a.*, t.id AS source_system_id FROM authorizations a JOIN source_systems t ON t.source_name = a.source_system
  QUALIFY row_number() OVER (PARTITION BY a.id, a.source_system
    ORDER BY try_cast(a.lastUpdatedAt AS TIMESTAMPTZ) DESC NULLS LAST, a.fetched_at DESC, a.page_no DESC, a.page_pos DESC) = 1
),
k AS (SELECT *, try_cast(trunc(try_cast(CASE WHEN starts_with(chargePointId, '[') THEN json_extract_string(chargePointId, '$[0]') ELSE chargePointId END AS DECIMAL(38,9))) AS BIGINT) AS cid, try_cast(trunc(try_cast(CASE WHEN starts_with(evseId, '[') THEN json_extract_string(evseId, '$[0]') ELSE evseId END AS DECIMAL(38,9))) AS BIGINT) AS sid FROM a)
SELECT k.id AS source_id, k.source_system_id, k.idTagUid AS card_id, ci.wid AS charger_id, si.wid AS socket_id,
       ui.wid AS user_id, k.status, timezone('UTC', try_cast(k.lastUpdatedAt AS TIMESTAMPTZ)) AS last_update_date, k.rejectionReason AS rejection_reason,
       k.source AS source_type, k.roaming.emsp AS emsp
FROM k
LEFT JOIN charger_ids ci ON ci.source_id = k.cid AND ci.source_system_id = k.source_system_id
LEFT JOIN socket_ids si ON si.source_id = k.sid AND si.source_system_id = k.source_system_id
LEFT JOIN user_ids ui ON ui.source_id = k.userId AND ui.source_system_id = k.source_system_id
