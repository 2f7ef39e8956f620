SELECT "timestamp", call_id, name, event_type, transcript, company FROM staged e
WHERE call_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sessions c WHERE c.ended_at IS NOT NULL AND c.call_id = e.call_id)
