-- Sum of energy, count of ids and greatest amount over all landed session rows.
SELECT sum(energy) AS sum_energy, count(id) AS count_id, max(amount) AS max_amount FROM charging_sessions
