-- Strongest socket per charger by maximum power.
WITH ev AS (SELECT * FROM evses QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1)
SELECT charge_point_id, source_system, id AS socket_id,
       CASE WHEN isnan(powerOptions.maxPower) THEN NULL ELSE powerOptions.maxPower END AS max_power_w
FROM ev WHERE charge_point_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY charge_point_id, source_system
  ORDER BY (powerOptions.maxPower IS NOT NULL AND NOT isnan(powerOptions.maxPower)) DESC,
           CASE WHEN isnan(powerOptions.maxPower) THEN NULL ELSE powerOptions.maxPower END DESC NULLS LAST, id ASC) = 1
