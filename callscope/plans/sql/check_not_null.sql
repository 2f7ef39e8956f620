SELECT 'call_id' AS column_name, * FROM call_events WHERE call_id IS NULL
UNION ALL SELECT 'event_type', * FROM call_events WHERE event_type IS NULL
UNION ALL SELECT 'timestamp', * FROM call_events WHERE "timestamp" IS NULL
UNION ALL SELECT 'name', * FROM call_events WHERE name IS NULL
UNION ALL SELECT 'company', * FROM call_events WHERE company IS NULL
