-- Socket types upper-cased and statuses lower-cased.
SELECT id, source_system, page_no, page_pos, upper(currentType) AS type, lower(status) AS status_lower FROM evses
