-- Session records updated strictly after 2024-06-01T00:00:00Z.
SELECT id, source_system, timezone('UTC', try_cast(lastUpdatedAt AS TIMESTAMPTZ)) AS last_update_date, page_no, page_pos
FROM charging_sessions
WHERE try_cast(lastUpdatedAt AS TIMESTAMPTZ) > TIMESTAMPTZ '2024-06-01 00:00:00+00'
