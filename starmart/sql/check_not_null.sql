, checks AS (
    SELECT batch_id, row_index, unnest(['uniq_id', 'date_time', 'city_id', 'customer_id', 'item_id']) AS column_name,
           unnest([uniq_id IS NULL, date_time IS NULL, city_id IS NULL, customer_id IS NULL, item_id IS NULL]) AS missing
    FROM staged_all
)
SELECT batch_id, row_index, column_name FROM checks WHERE missing
