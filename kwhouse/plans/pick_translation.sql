-- Name translation chosen by each location's country, else the first.
SELECT id, source_system, page_no, page_pos,
       coalesce(list_filter(name, lambda x: x.locale = country)[1], name[1]).translation AS name_text
FROM locations
