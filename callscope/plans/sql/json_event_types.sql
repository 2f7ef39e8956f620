WITH flat AS (
    SELECT d."timestamp", d.call_id, e.name, e.event_type, e.transcript, e.company, (i - 1)::BIGINT AS event_index
    FROM call_documents d, LATERAL (SELECT unnest(d.events) AS e, generate_subscripts(d.events, 1) AS i)),
dedup AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY call_id, event_index ORDER BY "timestamp" NULLS LAST, name NULLS LAST,
        event_type NULLS LAST, transcript NULLS LAST, company NULLS LAST) AS k FROM flat) WHERE k = 1)
SELECT event_type, count(*)::BIGINT AS events, count(DISTINCT call_id)::BIGINT AS calls,
       coalesce(event_type IN ('call_initiated', 'call_answered', 'information_provided', 'call_ended'), false) AS allowed
FROM dedup GROUP BY event_type
