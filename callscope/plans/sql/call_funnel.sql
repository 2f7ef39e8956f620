WITH s AS (SELECT * FROM staged WHERE call_id IS NOT NULL)
SELECT 1 AS stage_no, 'initiated' AS stage, count(DISTINCT call_id)::BIGINT AS calls FROM s WHERE event_type = 'call_initiated'
UNION ALL SELECT 2, 'answered', count(DISTINCT call_id) FROM s WHERE event_type = 'call_answered'
UNION ALL SELECT 3, 'information_provided', count(DISTINCT call_id) FROM s WHERE event_type = 'information_provided'
UNION ALL SELECT 4, 'ended', count(DISTINCT call_id) FROM s WHERE event_type = 'call_ended'
UNION ALL SELECT 5, 'completed', count(*) FROM sessions WHERE call_id IS NOT NULL AND is_hangup = false AND ended_at IS NOT NULL
