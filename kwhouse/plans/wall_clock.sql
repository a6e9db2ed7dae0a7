-- Written local start of each session record.
SELECT id, source_system, page_no, page_pos, try_cast(regexp_replace(startedAt, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS start_wall FROM charging_sessions
