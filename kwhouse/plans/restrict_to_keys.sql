-- Socket rows referenced by sessions landed on 2024-05-01 (UTC).
SELECT e.id, e.source_system, e.page_no, e.page_pos FROM evses e
WHERE EXISTS (SELECT 1 FROM charging_sessions s
              WHERE CAST(timezone('UTC', s.fetched_at) AS DATE) = DATE '2024-05-01'
                AND s.evseId = e.id AND s.source_system = e.source_system)
