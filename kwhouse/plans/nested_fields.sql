-- Coordinates read from each location's geoposition.
SELECT id, source_system, page_no, page_pos, geoposition.latitude AS latitude, geoposition.longitude AS longitude FROM locations
