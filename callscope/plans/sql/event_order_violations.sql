SELECT * FROM (
    SELECT call_id, coalesce(fa < fi, false) AS answer_before_start, coalesce(le < fi, false) AS end_before_start,
           coalesce(le < fa, false) AS end_before_answer FROM (
        SELECT call_id, min(CASE WHEN event_type = 'call_initiated' THEN "timestamp" END) AS fi,
               min(CASE WHEN event_type = 'call_answered' THEN "timestamp" END) AS fa,
               max(CASE WHEN event_type = 'call_ended' THEN "timestamp" END) AS le
        FROM staged WHERE call_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY call_id))
WHERE answer_before_start OR end_before_start OR end_before_answer
