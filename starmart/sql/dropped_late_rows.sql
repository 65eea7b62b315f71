SELECT business_date, count(*) AS staged,
       count(*) FILTER (WHERE CAST(date_time AS DATE) < business_date) AS "before",
       count(*) FILTER (WHERE CAST(date_time AS DATE) > business_date) AS "after",
       count(*) FILTER (WHERE CAST(date_time AS DATE) = business_date) AS kept
FROM staged_inc GROUP BY business_date
