-- Session status text replaced by its dictionary id within the tenant.
WITH v AS (
  SELECT s.*, t.id AS source_system_id FROM charging_sessions s JOIN source_systems t ON t.source_name = s.source_system
  QUALIFY row_number() OVER (PARTITION BY s.id, s.source_system
    ORDER BY try_cast(s.lastUpdatedAt AS TIMESTAMPTZ) DESC NULLS LAST, s.fetched_at DESC, s.page_no DESC, s.page_pos DESC) = 1
),
codes AS (SELECT lower(source_status) AS k, source_entity, max(id) AS id FROM status_codes
          WHERE dictionary = 'session_status' GROUP BY 1, 2)
SELECT v.id AS source_id, v.source_system_id, v.status AS status_text, c.id AS status
FROM v LEFT JOIN codes c ON c.k = lower(v.status) AND c.source_entity = v.source_system_id
