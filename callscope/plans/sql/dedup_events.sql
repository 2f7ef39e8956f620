SELECT call_id, event_type, "timestamp", name, company, transcript, 1::BIGINT AS rn FROM (
    SELECT *, row_number() OVER (PARTITION BY call_id, "timestamp"
        ORDER BY event_type ASC NULLS LAST, name ASC NULLS LAST, company ASC NULLS LAST, transcript ASC NULLS LAST) AS k
    FROM typed_text) WHERE k = 1
