-- User names without control characters.
SELECT id, source_system, page_no, page_pos,
       regexp_replace(firstName, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS first_name,
       regexp_replace(lastName, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS last_name
FROM user_accounts
