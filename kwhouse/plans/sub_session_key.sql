-- Sub-session key of each reading day.
WITH r AS (
  SELECT *, try_cast(timestamp AS TIMESTAMPTZ) AS rt,
         CAST(try_cast(regexp_replace(timestamp, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS DATE) AS reading_date
  FROM session_readings
),
last AS (
  SELECT * FROM r WHERE rt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, source_system, reading_date
                             ORDER BY rt DESC, fetched_at DESC, page_no DESC, page_pos DESC) = 1
),
o AS (SELECT id, source_system, reading_date,
             row_number() OVER (PARTITION BY id, source_system ORDER BY reading_date) AS m FROM last)
SELECT id, source_system, reading_date, printf('%d_%02d', id, m) AS sub_session_id FROM o
