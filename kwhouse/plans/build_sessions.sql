-- Session fact rows with kWh, minutes, prices, start hour and keys.
WITH cp AS (SELECT * FROM charge_points QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1), ev AS (SELECT * FROM evses QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1), sk AS (
  SELECT ev.*, t.id AS source_system_id, cp.name AS charger_name,
         coalesce(cp.name, 'None') || '_' || coalesce(ev.physicalReference, 'None') AS socket_key
  FROM ev JOIN cp ON ev.charge_point_id = cp.id AND ev.source_system = cp.source_system
  JOIN source_systems t ON t.source_name = ev.source_system
), socket_ok AS (SELECT * FROM sk QUALIFY count(*) OVER (PARTITION BY socket_key, source_system_id) = 1),
socket_ids AS (SELECT id AS source_id, source_system_id, row_number() OVER (ORDER BY source_system_id, id) AS wid FROM socket_ok), auth_keys AS (
  SELECT DISTINCT a.id, t.id AS source_system_id FROM authorizations a JOIN source_systems t ON t.source_name = a.source_system
  WHERE try_cast(a.lastUpdatedAt AS TIMESTAMPTZ) > TIMESTAMPTZ '2022-01-01 00:00:00+00'
),
auth_ids AS (SELECT id AS source_id, source_system_id, row_number() OVER (ORDER BY source_system_id, id) AS wid FROM auth_keys), v AS (
  SELECT s.*, t.id AS source_system_id,
         try_cast(s.startedAt AS TIMESTAMPTZ) AS si, try_cast(s.stoppedAt AS TIMESTAMPTZ) AS so,
         try_cast(regexp_replace(s.startedAt, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS ws, try_cast(regexp_replace(s.stoppedAt, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS stop_wall,
         timezone('UTC', try_cast(s.lastUpdatedAt AS TIMESTAMPTZ)) AS last_update_date
  FROM charging_sessions s JOIN source_systems t ON t.source_name = s.source_system
  QUALIFY row_number() OVER (PARTITION BY s.id, s.source_system
    ORDER BY try_cast(s.lastUpdatedAt AS TIMESTAMPTZ) DESC NULLS LAST, s.fetched_at DESC, s.page_no DESC, s.page_pos DESC) = 1
),
sess AS (SELECT *, coalesce(stop_wall, ws) AS we FROM v WHERE ws IS NOT NULL AND si IS NOT NULL), c AS (SELECT lower(source_status) AS k, source_entity, max(id) AS id FROM status_codes
          WHERE dictionary = 'session_status' GROUP BY 1, 2)
SELECT s.id AS source_id, s.source_system_id, s.id AS session_id, si.wid AS socket_id, s.userId AS user_id,
       ai.wid AS authorization_id, c.id AS status, s.ws AS start_date, s.stop_wall AS end_date,
       strftime(s.ws, '%H') || ':00' AS start_hour, CASE WHEN isnan(s.energy / 1000.0) THEN NULL ELSE s.energy / 1000.0 END AS total_energy_kwh,
       (epoch_us(s.so) - epoch_us(s.si)) / 60000000.0 AS total_duration_min,
       CASE WHEN isnan(s.amount) THEN NULL ELSE s.amount END AS total_price, CASE WHEN isnan(s.totalAmount.withoutTax) THEN NULL ELSE s.totalAmount.withoutTax END AS total_price_without_taxes,
       s.last_update_date
FROM sess s
LEFT JOIN socket_ids si ON si.source_id = s.evseId AND si.source_system_id = s.source_system_id
LEFT JOIN auth_ids ai ON ai.source_id = s.authorizationId AND ai.source_system_id = s.source_system_id
LEFT JOIN c ON c.k = lower(s.status) AND c.source_entity = s.source_system_id
