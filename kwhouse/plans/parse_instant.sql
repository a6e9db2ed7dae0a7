-- Instant of each reading timestamp.
SELECT id, source_system, page_no, page_pos, timezone('UTC', try_cast(timestamp AS TIMESTAMPTZ)) AS reading_time FROM session_readings
