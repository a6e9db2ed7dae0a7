-- Authorization rows with the roaming e-MSP promoted to a column.
SELECT id, source_system, status, roaming.emsp AS emsp, page_no, page_pos FROM authorizations
