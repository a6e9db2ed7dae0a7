-- First arrival per (tenant, socket, start text, end text); nulls compare equal.
SELECT source_system, evseId, startedAt, endedAt, id, page_no, page_pos
FROM downtime_events
QUALIFY row_number() OVER (PARTITION BY source_system, evseId, startedAt, endedAt
                           ORDER BY fetched_at, page_no, page_pos) = 1
