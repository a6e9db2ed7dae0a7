-- Each month at its close and now: the sessions are worked out anew for every closing time (DuckDB).
WITH tenants AS (
  SELECT id AS source_system_id, source_name, time_zone FROM source_systems
),
landed AS (
  SELECT s.id, t.source_system_id, s.fetched_at, s.page_no, s.page_pos, upper(s.currency) AS currency,
         try_cast(s.lastUpdatedAt AS TIMESTAMPTZ) AS stamp,
         CASE WHEN try_cast(s.startedAt AS TIMESTAMPTZ) IS NOT NULL THEN CAST(date_trunc('month',
           try_cast(regexp_replace(s.startedAt, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)) AS DATE) END AS month,
         CASE WHEN isnan(s.energy) THEN NULL ELSE s.energy / 1000.0 END AS energy_kwh,
         CASE WHEN isnan(s.totalAmount.withoutTax) THEN NULL ELSE s.totalAmount.withoutTax END AS net_revenue
  FROM charging_sessions s JOIN tenants t ON t.source_name = s.source_system
),
months AS (
  SELECT source_system_id, month AS closing,
         timezone(time_zone, CAST(month + INTERVAL 1 MONTH + INTERVAL 4 DAY AS TIMESTAMP)) AS closed_at
  FROM (SELECT DISTINCT source_system_id, month FROM landed WHERE month IS NOT NULL) JOIN tenants USING (source_system_id)
),
closed AS (
  SELECT l.*, m.closing
  FROM landed l JOIN months m ON m.source_system_id = l.source_system_id AND l.fetched_at AT TIME ZONE 'UTC' < m.closed_at
  QUALIFY row_number() OVER (PARTITION BY l.id, l.source_system_id, m.closing
                             ORDER BY l.stamp DESC NULLS LAST, l.fetched_at DESC, l.page_no DESC, l.page_pos DESC) = 1
),
now AS (
  SELECT * FROM landed
  QUALIFY row_number() OVER (PARTITION BY id, source_system_id
                             ORDER BY stamp DESC NULLS LAST, fetched_at DESC, page_no DESC, page_pos DESC) = 1
),
sides AS (
  SELECT source_system_id, currency, month, 1 AS c, NULL AS n, energy_kwh AS ec, NULL AS en, net_revenue AS rc, NULL AS rn
  FROM closed WHERE month = closing
  UNION ALL
  SELECT source_system_id, currency, month, NULL, 1, NULL, energy_kwh, NULL, net_revenue FROM now WHERE month IS NOT NULL
)
SELECT source_system_id, currency, month, count(c) AS sessions_closed, count(n) AS sessions_now,
       sum(ec) AS energy_kwh_closed, sum(en) AS energy_kwh_now, sum(rc) AS net_revenue_closed, sum(rn) AS net_revenue_now
FROM sides GROUP BY ALL
