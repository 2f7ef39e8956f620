SELECT caller_company, count(call_id)::BIGINT AS call_count, 'All calls' AS metric FROM clean GROUP BY caller_company
