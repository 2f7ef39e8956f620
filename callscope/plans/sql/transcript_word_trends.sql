WITH spoken AS (
    SELECT t.call_id, date_trunc('week', s.started_at)::DATE AS week_start, lower(t.transcript) AS said
    FROM staged t JOIN sessions s ON t.call_id = s.call_id
    WHERE t.transcript IS NOT NULL AND s.started_at IS NOT NULL
),
weeks AS (SELECT week_start, count(DISTINCT call_id) AS n FROM spoken GROUP BY 1),
words AS (
    SELECT word, week_start, count(DISTINCT call_id) AS calls
    FROM (SELECT call_id, week_start, unnest(regexp_extract_all(said, '[\p{L}\p{M}]+')) AS word FROM spoken) GROUP BY 1, 2
)
SELECT w.word, w.week_start, w.calls::BIGINT AS calls, w.calls::DOUBLE / k.n AS share,
       coalesce(b.calls, 0)::DOUBLE / p.n AS prev_share
FROM words w JOIN weeks k USING (week_start)
LEFT JOIN weeks p ON p.week_start = w.week_start - 7
LEFT JOIN words b ON b.word = w.word AND b.week_start = w.week_start - 7
