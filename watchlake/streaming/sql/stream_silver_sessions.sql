SELECT * FROM silver_sessions
