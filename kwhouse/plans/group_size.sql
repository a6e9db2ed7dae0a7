-- Each socket with the socket count of its charger; null charger id gives null.
WITH s AS (SELECT * FROM evses QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1)
SELECT id AS source_id, source_system, charge_point_id,
       CASE WHEN charge_point_id IS NULL THEN NULL
            ELSE count(*) OVER (PARTITION BY charge_point_id, source_system) END AS group_size
FROM s
