SELECT * FROM sessions WHERE ended_at < started_at
