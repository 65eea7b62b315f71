SELECT DISTINCT item_id, item_name FROM staged_history
