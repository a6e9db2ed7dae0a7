-- Outage records of type exactly 'downtime'.
SELECT id, source_system, evseId, startedAt, endedAt, page_no, page_pos FROM downtime_events WHERE type = 'downtime'
