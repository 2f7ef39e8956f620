SELECT "timestamp", call_id, name, event_type, transcript, company FROM staged
