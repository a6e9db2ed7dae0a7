-- Newest version of each authorization.
SELECT id, source_system, status, lastUpdatedAt, page_no, page_pos
FROM authorizations
QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY try_cast(lastUpdatedAt AS TIMESTAMPTZ) DESC NULLS LAST, fetched_at DESC, page_no DESC, page_pos DESC) = 1
