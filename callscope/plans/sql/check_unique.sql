SELECT call_id, count(*)::BIGINT AS n_rows FROM call_durations WHERE call_id IS NOT NULL GROUP BY call_id HAVING count(*) > 1
