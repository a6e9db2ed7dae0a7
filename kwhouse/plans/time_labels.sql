-- Hour and day labels of each session record's written start.
SELECT id, source_system, page_no, page_pos,
       strftime(try_cast(regexp_replace(startedAt, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP), '%H') || ':00' AS start_hour,
       strftime(try_cast(regexp_replace(startedAt, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP), '%Y-%m-%d') AS start_day
FROM charging_sessions
