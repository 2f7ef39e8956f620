SELECT lower(trim(company)) AS norm_company, count(DISTINCT company)::BIGINT AS spellings, count(*)::BIGINT AS rows
FROM call_events WHERE source_file LIKE '%.csv' AND company IS NOT NULL AND trim(company) <> ''
GROUP BY 1 HAVING count(DISTINCT company) >= 2
