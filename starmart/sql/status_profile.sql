SELECT business_date, status, count(*) AS lines, coalesce(status = 'refunded', false) AS counts_as_refund
FROM staged_inc GROUP BY business_date, status
