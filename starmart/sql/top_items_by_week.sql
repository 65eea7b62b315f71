, weekly AS (
    SELECT item_id, CAST(date_trunc('week', fact_date) AS DATE) AS week_start,
           CAST(sum(payment_amount) AS DECIMAL(20, 2)) AS net_amount
    FROM f_sales GROUP BY ALL
), ranked AS (
    SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY net_amount DESC, item_id) AS INTEGER) AS rank,
           item_id, net_amount
    FROM weekly WHERE net_amount IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 10
