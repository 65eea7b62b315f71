, per_batch AS (
    SELECT CAST(date_id AS DATE) AS research_date, category_id, geo_id, batch_id, business_date,
           sum(sales_qty) AS sales_qty, sum(sales_amt) AS sales_amt
    FROM customer_research GROUP BY ALL
), latest AS (
    SELECT * FROM per_batch
    QUALIFY row_number() OVER (PARTITION BY research_date, category_id, geo_id
                               ORDER BY business_date IS NOT NULL DESC, business_date DESC, batch_id DESC) = 1
)
SELECT research_date, geo_id, CAST(sum(sales_qty) AS BIGINT) AS sales_qty,
       CAST(sum(sales_amt) AS DECIMAL(30, 2)) AS sales_amt, count(DISTINCT category_id) AS categories
FROM latest GROUP BY ALL
