SELECT report_id, name, price FROM price_log
