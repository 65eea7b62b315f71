SELECT customer_id, count(DISTINCT city_id) AS cities, max(city_id) AS max_city_id,
       arg_max(city_id, strftime(date_time, '%Y-%m-%d %H:%M:%S') || '|' || uniq_id) AS latest_city_id
FROM staged_all GROUP BY customer_id
