-- Seconds and minutes of each outage record.
SELECT id, source_system, page_no, page_pos,
       (epoch_us(try_cast(endedAt AS TIMESTAMPTZ)) - epoch_us(try_cast(startedAt AS TIMESTAMPTZ))) / 1000000.0 AS seconds,
       (epoch_us(try_cast(endedAt AS TIMESTAMPTZ)) - epoch_us(try_cast(startedAt AS TIMESTAMPTZ))) / 60000000.0 AS minutes
FROM downtime_events
