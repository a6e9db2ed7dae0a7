-- Sessions and energy at each of the twelve combinations of levels (DuckDB).
WITH tenants AS (
  SELECT id AS source_system_id, source_name, time_zone FROM source_systems
),
versions AS (
  SELECT s.*, t.source_system_id, t.time_zone,
         try_cast(regexp_replace(s.startedAt, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS ws,
         try_cast(s.startedAt AS TIMESTAMPTZ) AS start_at, try_cast(s.stoppedAt AS TIMESTAMPTZ) AS stop_at,
         CASE WHEN isnan(s.energy) THEN NULL ELSE s.energy / 1000.0 END AS energy_kwh
  FROM charging_sessions s JOIN tenants t ON s.source_system = t.source_name
  QUALIFY row_number() OVER (
    PARTITION BY s.id, s.source_system
    ORDER BY try_cast(s.lastUpdatedAt AS TIMESTAMPTZ) DESC NULLS LAST,
             s.fetched_at DESC, s.page_no DESC, s.page_pos DESC) = 1
),
sessions AS (
  SELECT * FROM versions WHERE ws IS NOT NULL AND start_at IS NOT NULL
),
ev AS (
  SELECT * FROM evses
  QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1
),
cp AS (
  SELECT * FROM charge_points
  QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1
),
pa AS (SELECT DISTINCT id, source_system FROM partners),
loc AS (
  SELECT * FROM locations
  QUALIFY row_number() OVER (PARTITION BY id, source_system ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1
),
facts AS (
  SELECT s.source_system_id, pa.id AS partner_source_id, upper(loc.country) AS country,
         CAST(date_trunc('month', s.ws) AS DATE) AS month, s.energy_kwh, s.userId
  FROM sessions s
  LEFT JOIN ev ON ev.id = s.evseId AND ev.source_system = s.source_system
  LEFT JOIN cp ON cp.id = ev.charge_point_id AND cp.source_system = ev.source_system
  LEFT JOIN pa ON pa.id = cp.partner.id AND pa.source_system = cp.source_system
  LEFT JOIN loc ON loc.id = cp.locationId AND loc.source_system = cp.source_system
)
SELECT source_system_id, partner_source_id, country, month,
       grouping(source_system_id) = 1 AS all_tenants, grouping(partner_source_id) = 1 AS all_partners,
       grouping(country) = 1 AS all_countries, grouping(month) = 1 AS all_months,
       count(*) AS sessions, sum(energy_kwh) AS energy_kwh
FROM facts
GROUP BY GROUPING SETS (
  (source_system_id, partner_source_id, country, month), (source_system_id, partner_source_id, country),
  (source_system_id, partner_source_id, month), (source_system_id, partner_source_id),
  (source_system_id, country, month), (source_system_id, country), (source_system_id, month), (source_system_id),
  (country, month), (country), (month), ()
)
