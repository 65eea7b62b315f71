SELECT DISTINCT city_id, city_name FROM staged_history
