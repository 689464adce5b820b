SELECT metric_date, daily_active_users, total_sessions, completed_sessions, total_hours_streamed,
       avg_completion_rate
FROM playback_days
