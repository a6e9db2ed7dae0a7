-- Distinct usable charger ids referenced by authorizations, per tenant.
SELECT DISTINCT source_system, v AS charger_source_id FROM (
  SELECT source_system, try_cast(trunc(try_cast(CASE WHEN starts_with(chargePointId, '[') THEN json_extract_string(chargePointId, '$[0]') ELSE chargePointId END AS DECIMAL(38,9))) AS BIGINT) AS v FROM authorizations)
WHERE v IS NOT NULL AND v <> 0
