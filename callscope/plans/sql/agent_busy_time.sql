WITH busy AS (
    SELECT agent_company, agent_name, started_at::DATE AS call_date, started_at, ended_at
    FROM sessions WHERE call_id IS NOT NULL AND agent_name IS NOT NULL AND ended_at > started_at
), levels AS (
    SELECT agent_company, agent_name, call_date, moment, sum(delta) AS delta FROM (
        SELECT agent_company, agent_name, call_date, started_at AS moment, 1 AS delta FROM busy
        UNION ALL SELECT agent_company, agent_name, call_date, ended_at, -1 FROM busy)
    GROUP BY ALL
), spans AS (
    SELECT agent_company, agent_name, call_date, sum(delta) OVER w AS level,
           epoch_us(lead(moment) OVER w) - epoch_us(moment) AS us
    FROM levels WINDOW w AS (PARTITION BY agent_company, agent_name, call_date ORDER BY moment)
), totals AS (
    SELECT agent_company, agent_name, call_date, sum(CASE WHEN level >= 1 THEN us ELSE 0 END) AS busy_us,
           sum(CASE WHEN level >= 2 THEN us ELSE 0 END) AS overlap_us
    FROM spans GROUP BY ALL
)
SELECT t.agent_company, t.agent_name, t.call_date, count(*) AS calls,
       (any_value(busy_us)::DECIMAL(24,0) / 1000000)::DECIMAL(20,6), (any_value(overlap_us)::DECIMAL(24,0) / 1000000)::DECIMAL(20,6)
FROM totals t JOIN busy b ON b.agent_company IS NOT DISTINCT FROM t.agent_company AND b.agent_name = t.agent_name
    AND b.call_date = t.call_date
GROUP BY t.agent_company, t.agent_name, t.call_date
