, span AS (
    SELECT min(d) AS lo, max(d) AS hi FROM (
        SELECT CAST(date_time AS DATE) AS d FROM user_order_log
        UNION ALL SELECT CAST(date_time AS DATE) FROM user_order_log_inc)
), days AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_actual FROM span
)
SELECT CAST(strftime(date_actual, '%Y%m%d') AS INTEGER) AS date_id, date_actual,
       CAST(weekofyear(date_actual) AS INTEGER) AS week_of_year, CAST(year(date_actual) AS INTEGER) AS year_actual,
       CAST(date_trunc('week', date_actual) AS DATE) AS first_day_of_week,
       CAST(date_trunc('week', date_actual) AS DATE) + 6 AS last_day_of_week
FROM days
