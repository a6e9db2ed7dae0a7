-- E-mail verification text as a boolean.
SELECT id, source_system, page_no, page_pos,
       CASE lower(emailVerified) WHEN 'true' THEN true WHEN 'false' THEN false END AS email_verified
FROM user_accounts
