SELECT * FROM sessions WHERE duration_seconds <= 0
