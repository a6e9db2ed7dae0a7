-- Session feed with ignored fields dropped and warehouse names.
SELECT id AS source_id, evseId AS socket_source_id, userId AS user_id, authorizationId AS authorization_id,
       status, startedAt AS start_date, stoppedAt AS end_date, lastUpdatedAt AS last_update_date,
       energy AS total_energy_kwh, amount AS total_price, totalAmount, extendedBySessionId, originalSessionId,
       source_system, timezone('UTC', fetched_at) AS fetched_at, page_no, page_pos
FROM charging_sessions
