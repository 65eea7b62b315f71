, per_batch AS (
    SELECT CAST(date_id AS DATE) AS research_date, category_id, geo_id, batch_id, business_date,
           sum(sales_qty) AS sales_qty, sum(sales_amt) AS sales_amt
    FROM customer_research GROUP BY ALL
)
SELECT research_date, category_id, geo_id,
       CAST(arg_max_null(sales_qty, (business_date IS NOT NULL, coalesce(business_date, DATE '0001-01-01'), batch_id)) AS BIGINT) AS sales_qty,
       CAST(arg_max_null(sales_amt, (business_date IS NOT NULL, coalesce(business_date, DATE '0001-01-01'), batch_id)) AS DECIMAL(24, 2)) AS sales_amt,
       count(*) AS versions
FROM per_batch GROUP BY ALL
