-- Distinct sockets of one tenant in a set of statuses.
SELECT DISTINCT id, charge_point_id, status FROM evses
WHERE source_system = 'Quintaro Charge' AND status IN ('available', 'occupied')
