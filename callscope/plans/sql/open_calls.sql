SELECT call_id, agent_name, caller_name, caller_company, started_at,
       (((epoch_us((SELECT max(greatest(started_at, ended_at)) FROM sessions)) - epoch_us(started_at))::DECIMAL(20,0)) / 1000000)::DECIMAL(20,6) AS open_seconds
FROM sessions WHERE call_id IS NOT NULL AND started_at IS NOT NULL AND ended_at IS NULL
