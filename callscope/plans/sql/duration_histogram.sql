SELECT caller_company,
       CASE WHEN duration_seconds < 0 THEN 'negative' WHEN duration_seconds = 0 THEN 'zero'
            WHEN duration_seconds < 15 THEN 'under_15' WHEN duration_seconds < 60 THEN '15_to_60'
            WHEN duration_seconds < 300 THEN '60_to_300' WHEN duration_seconds < 900 THEN '300_to_900'
            WHEN duration_seconds < 3600 THEN '900_to_3600' ELSE '3600_plus' END AS band,
       count(*)::BIGINT AS calls
FROM clean WHERE call_id IS NOT NULL GROUP BY ALL
