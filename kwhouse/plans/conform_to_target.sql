-- Normalized session rows reduced to the target's columns and types.
SELECT id AS source_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS total_price, CASE WHEN isnan(energy) THEN NULL ELSE energy END AS total_energy_kwh,
       authorizationId AS authorization_id, userId AS user_id
FROM charging_sessions
