SELECT item_id, count(*) AS lines, count(*) FILTER (WHERE status = 'refunded') AS refunded_lines,
       CAST(count(*) FILTER (WHERE status = 'refunded') AS DOUBLE) / count(*) AS refund_share,
       CAST(sum(payment_amount) FILTER (WHERE status = 'refunded') AS DECIMAL(20, 2)) AS refunded_amount
FROM staged_inc GROUP BY item_id
