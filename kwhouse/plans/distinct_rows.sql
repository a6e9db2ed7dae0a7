-- Distinct socket ids referenced by session rows, per tenant.
SELECT DISTINCT evseId, source_system FROM charging_sessions
