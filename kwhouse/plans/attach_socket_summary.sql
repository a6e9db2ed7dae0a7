-- Chargers with their socket summary (inner join).
WITH cp AS (SELECT * FROM charge_points QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1), ev AS (SELECT * FROM evses QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1), summ AS (
  SELECT charge_point_id, source_system, count(*) OVER (PARTITION BY charge_point_id, source_system) AS no_socket,
         upper(currentType) AS stype,
         CASE WHEN isnan(powerOptions.maxPower) THEN NULL ELSE powerOptions.maxPower / 1000.0 END AS max_power,
         row_number() OVER (PARTITION BY charge_point_id, source_system
           ORDER BY (powerOptions.maxPower IS NOT NULL AND NOT isnan(powerOptions.maxPower)) DESC,
                    CASE WHEN isnan(powerOptions.maxPower) THEN NULL ELSE powerOptions.maxPower END DESC NULLS LAST,
                    id ASC) AS rk
  FROM ev WHERE charge_point_id IS NOT NULL
  QUALIFY rk = 1
)
SELECT cp.id AS source_id, t.id AS source_system_id, cp.name, s.no_socket, s.stype AS type, s.max_power
FROM cp JOIN summ s ON s.charge_point_id = cp.id AND s.source_system = cp.source_system JOIN source_systems t ON t.source_name = cp.source_system
