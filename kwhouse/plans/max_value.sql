-- Latest session update instant per tenant; null for a tenant without sessions.
SELECT t.source_name, m.max_last_update
FROM source_systems t
LEFT JOIN (SELECT source_system, max(timezone('UTC', try_cast(lastUpdatedAt AS TIMESTAMPTZ))) AS max_last_update
           FROM charging_sessions GROUP BY source_system) m
  ON m.source_system = t.source_name
