SELECT day::DATE AS full_date, year(day)::INT AS year, quarter(day)::INT AS quarter,
       month(day)::INT AS month, rpad(monthname(day), 9, ' ') AS month_name,
       week(day)::INT AS week, dayofmonth(day)::INT AS day_of_month,
       dayofweek(day)::INT AS day_of_week, rpad(dayname(day), 9, ' ') AS day_name,
       dayname(day) IN ('Saturday', 'Sunday') AS is_weekend, false AS is_holiday,
       count(start_ts) AS total_sessions
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) AS days(day)
LEFT JOIN silver_sessions ON start_ts::DATE = day::DATE
GROUP BY day
