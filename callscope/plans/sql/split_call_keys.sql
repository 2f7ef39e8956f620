SELECT lower(trim(call_id)) AS norm_key, count(DISTINCT call_id)::BIGINT AS variants, count(*)::BIGINT AS rows
FROM call_events WHERE source_file LIKE '%.csv' AND call_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT call_id) >= 2
