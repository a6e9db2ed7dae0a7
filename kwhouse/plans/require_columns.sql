-- Session records with a start.
SELECT id, source_system, startedAt, page_no, page_pos FROM charging_sessions WHERE startedAt IS NOT NULL
