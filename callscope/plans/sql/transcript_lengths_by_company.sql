WITH per_call AS (
    SELECT coalesce(company, 'Unknown') AS company, call_id, sum(coalesce(length(transcript), 0)) AS chars
    FROM staged WHERE call_id IS NOT NULL GROUP BY 1, 2
),
per_company AS (
    SELECT coalesce(company, 'Unknown') AS company, count(*)::BIGINT AS events,
           count(transcript)::BIGINT AS transcript_events,
           sum(coalesce(length(transcript), 0))::BIGINT AS transcript_chars,
           max(coalesce(length(transcript), 0))::BIGINT AS max_event_chars
    FROM staged GROUP BY 1
)
SELECT e.company, e.events, e.transcript_events, e.transcript_chars, e.max_event_chars,
       coalesce(c.calls, 0)::BIGINT AS calls, c.max_call_chars::BIGINT AS max_call_chars,
       c.avg_call_chars::DOUBLE AS avg_call_chars
FROM per_company e
LEFT JOIN (SELECT company, count(*) AS calls, max(chars) AS max_call_chars, avg(chars) AS avg_call_chars
           FROM per_call GROUP BY company) c USING (company)
