-- User dimension rows with e-mail flag and user_status key.
WITH u AS (SELECT u.*, t.id AS source_system_id FROM (SELECT * FROM user_accounts QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1) u JOIN source_systems t ON t.source_name = u.source_system),
c AS (SELECT lower(source_status) AS k, source_entity, max(id) AS id FROM status_codes
          WHERE dictionary = 'user_status' GROUP BY 1, 2)
SELECT u.id AS source_id, u.source_system_id, u.email,
       CASE lower(u.emailVerified) WHEN 'true' THEN true WHEN 'false' THEN false END AS email_verified,
       u.firstName AS first_name, u.lastName AS last_name, u.receiveNewsAndPromotions AS receive_news_and_promotions,
       timezone('UTC', try_cast(u.createdAt AS TIMESTAMPTZ)) AS created_at, c.id AS status
FROM u LEFT JOIN c ON c.k = lower(u.status) AND c.source_entity = u.source_system_id
