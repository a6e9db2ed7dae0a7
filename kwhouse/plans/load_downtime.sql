-- socket_downtime after one incremental run on an empty warehouse.
SELECT row_number() OVER (ORDER BY b.source_system_id, b.source_id) AS id, b.*
FROM (
WITH cp AS (SELECT * FROM charge_points QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1), ev AS (SELECT * FROM evses QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1), sk AS (
  SELECT ev.*, t.id AS source_system_id, cp.name AS charger_name,
         coalesce(cp.name, 'None') || '_' || coalesce(ev.physicalReference, 'None') AS socket_key
  FROM ev JOIN cp ON ev.charge_point_id = cp.id AND ev.source_system = cp.source_system
  JOIN source_systems t ON t.source_name = ev.source_system
), socket_ok AS (SELECT * FROM sk QUALIFY count(*) OVER (PARTITION BY socket_key, source_system_id) = 1),
socket_ids AS (SELECT id AS source_id, source_system_id, row_number() OVER (ORDER BY source_system_id, id) AS wid FROM socket_ok),
d AS (
  SELECT d.*, si.wid AS socket_id, t.id AS source_system_id
  FROM (SELECT * FROM downtime_events WHERE try_cast(lastUpdatedAt AS TIMESTAMPTZ) > TIMESTAMPTZ '2022-01-01 00:00:00+00') d JOIN source_systems t ON t.source_name = d.source_system
  JOIN socket_ids si ON si.source_id = d.evseId AND si.source_system_id = t.id
  WHERE d.type = 'downtime'
),
first_seen AS (
  SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY socket_id, startedAt, endedAt ORDER BY fetched_at, page_no, page_pos) = 1
),
latest AS (
  SELECT * FROM first_seen QUALIFY row_number() OVER (PARTITION BY id, source_system_id ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1
)
SELECT id AS source_id, source_system_id, socket_id, timezone('UTC', try_cast(startedAt AS TIMESTAMPTZ)) AS start_date, timezone('UTC', try_cast(endedAt AS TIMESTAMPTZ)) AS end_date,
       (epoch_us(try_cast(endedAt AS TIMESTAMPTZ)) - epoch_us(try_cast(startedAt AS TIMESTAMPTZ))) / 1000000.0 / 60.0 AS total_downtime_minutes,
       (epoch_us(try_cast(endedAt AS TIMESTAMPTZ)) - epoch_us(try_cast(startedAt AS TIMESTAMPTZ))) / 1000000.0 AS total_downtime_seconds
FROM latest
) b

