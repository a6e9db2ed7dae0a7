-- Session energy in kWh.
SELECT id, source_system, page_no, page_pos, energy / 1000.0 AS energy_kwh FROM charging_sessions
