, checks AS (
    SELECT batch_id, uniq_id,
           unnest(['uniq_id', 'city_name', 'first_name', 'last_name', 'item_name', 'status', 'payment_amount']) AS column_name,
           unnest([uniq_id, city_name, first_name, last_name, item_name, status, CAST(payment_amount AS VARCHAR)]) AS value,
           unnest([length(uniq_id) > 32, length(city_name) > 100, length(first_name) > 100, length(last_name) > 100,
                   length(item_name) > 100, length(status) > 15, abs(payment_amount) > 99999999.99]) AS bad
    FROM staged_all
)
SELECT batch_id, uniq_id, column_name, value FROM checks WHERE bad
