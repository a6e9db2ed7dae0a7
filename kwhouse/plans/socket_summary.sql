-- Socket count and strongest socket per charger.
WITH s AS (SELECT * FROM evses QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1),
r AS (
  SELECT *, count(*) OVER (PARTITION BY charge_point_id, source_system) AS no_socket,
         row_number() OVER (PARTITION BY charge_point_id, source_system
           ORDER BY (powerOptions.maxPower IS NOT NULL AND NOT isnan(powerOptions.maxPower)) DESC,
                    CASE WHEN isnan(powerOptions.maxPower) THEN NULL ELSE powerOptions.maxPower END DESC NULLS LAST,
                    id ASC) AS rk
  FROM s WHERE charge_point_id IS NOT NULL
)
SELECT charge_point_id, source_system, no_socket, upper(currentType) AS type,
       CASE WHEN isnan(powerOptions.maxPower) THEN NULL ELSE powerOptions.maxPower / 1000.0 END AS max_power
FROM r WHERE rk = 1
