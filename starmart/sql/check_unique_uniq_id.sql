SELECT business_date, uniq_id, count(*) AS files FROM staged_inc GROUP BY ALL HAVING count(*) > 1
