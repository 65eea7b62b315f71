SELECT customer_id, first_name, last_name, max(city_id) AS city_id FROM staged_history GROUP BY ALL
