SELECT source_file,
       count(*)::BIGINT AS records,
       count(DISTINCT call_id)::BIGINT AS calls,
       (count(DISTINCT call_id) FILTER (WHERE event_type = 'call_initiated'))::BIGINT AS opened,
       (count(DISTINCT call_id) FILTER (WHERE event_type = 'call_ended'))::BIGINT AS completed,
       (count(DISTINCT call_id)
        - count(DISTINCT call_id) FILTER (WHERE event_type IN ('call_initiated', 'call_ended')))::BIGINT AS updated_only,
       (count(*) FILTER (WHERE call_id IS NULL))::BIGINT AS keyless_records
FROM raw
GROUP BY source_file
