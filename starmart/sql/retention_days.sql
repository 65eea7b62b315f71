SELECT DISTINCT business_date, CAST(isodow(business_date) - 1 AS INTEGER) AS weekday_number,
       isodow(business_date) - 1 = 1 AS runs_retention
FROM user_order_log_inc
