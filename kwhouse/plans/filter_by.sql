-- Open active session records of one tenant.
SELECT id, status, startedAt, page_no, page_pos FROM charging_sessions
WHERE source_system = 'Brellow EV' AND status IN ('active', 'Active') AND stoppedAt IS NULL
