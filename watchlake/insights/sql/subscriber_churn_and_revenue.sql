WITH held AS (
    SELECT user_key, month::DATE AS month,
           arg_max(plan_name, (start_date, raw_subscription_id)) AS plan_name
    FROM silver_subscriptions,
         generate_series(date_trunc('month', start_date), DATE '2024-09-01', INTERVAL 1 MONTH)
             AS months(month)
    WHERE payment_status IN ('active', 'expired')
      AND last_day(month) BETWEEN start_date AND coalesce(end_date, 'infinity')
    GROUP BY ALL
), moves AS (
    SELECT coalesce(now.month, was.month + INTERVAL 1 MONTH)::DATE AS subscription_month,
           was.plan_name AS old_plan, now.plan_name AS new_plan
    FROM held now
    FULL JOIN held was ON was.user_key = now.user_key AND was.month + INTERVAL 1 MONTH = now.month
)
SELECT subscription_month, plan_name,
       count(*) FILTER (old_plan = plan_name) AS opening_subscribers,
       count(*) FILTER (new_plan = plan_name AND old_plan IS NULL) AS joined,
       count(*) FILTER (new_plan = plan_name AND old_plan != new_plan) AS switched_in,
       count(*) FILTER (old_plan = plan_name AND old_plan != new_plan) AS switched_out,
       count(*) FILTER (old_plan = plan_name AND new_plan IS NULL) AS churned,
       count(*) FILTER (new_plan = plan_name) AS closing_subscribers,
       round(100 * churned * 1000 // nullif(opening_subscribers, 0) * 0.001, 2)::DECIMAL(5, 2)
           AS churn_pct,
       (closing_subscribers * plan_price)::DECIMAL(18, 2) AS recurring_revenue
FROM moves JOIN known_plans ON plan_name IN (old_plan, new_plan)
WHERE subscription_month <= DATE '2024-09-01'
GROUP BY subscription_month, plan_name, plan_price
