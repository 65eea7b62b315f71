SELECT batch_id, date_id, category_id, geo_id, sales_qty, sales_amt FROM customer_research
