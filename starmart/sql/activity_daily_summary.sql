SELECT CAST(date_time AS DATE) AS activity_date, action_id, count(*) AS events,
       count(DISTINCT customer_id) AS customers, count(*) FILTER (WHERE customer_id IS NULL) AS anonymous,
       CAST(sum(quantity) AS BIGINT) AS units
FROM staged_activity WHERE date_time IS NOT NULL GROUP BY ALL
