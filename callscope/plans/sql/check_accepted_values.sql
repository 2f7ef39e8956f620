SELECT event_type, count(*)::BIGINT AS n_rows FROM call_events
WHERE event_type IS NOT NULL AND event_type NOT IN ('call_initiated', 'call_answered', 'information_provided', 'call_ended')
GROUP BY event_type
