SELECT call_id, "timestamp", count(*)::BIGINT AS rows,
       count(DISTINCT (coalesce(event_type, '<n>') || '|' || coalesce(name, '<n>') || '|' || coalesce(company, '<n>') || '|' || coalesce(transcript, '<n>')))::BIGINT AS variants
FROM typed_text GROUP BY call_id, "timestamp" HAVING variants >= 2
