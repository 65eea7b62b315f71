, stopped AS (
    SELECT DISTINCT load_date FROM load_lines WHERE CAST(date_time AS DATE) NOT IN (SELECT date_actual FROM d_calendar)
), dated_facts AS (
    SELECT *, CAST(date_time AS DATE) AS fact_date FROM load_facts WHERE load_date NOT IN (FROM stopped)
    QUALIFY row_number() OVER (PARTITION BY date_id, item_id, customer_id, city_id ORDER BY load_date DESC) = 1
), c AS (
    SELECT item_id, customer_id, signed_amount, week_of_year, first_day_of_week, last_day_of_week, fact_date,
           count(*) OVER (PARTITION BY customer_id, fact_date) AS pay_cnt, signed_amount * quantity AS pay
    FROM dated_facts JOIN d_calendar ON date_actual = fact_date
    WHERE isodow(fact_date) = 2 AND fact_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
)
SELECT CAST(count(DISTINCT customer_id) AS INTEGER) AS new_customers_count,
       CAST(count(DISTINCT customer_id) FILTER (WHERE pay_cnt = 2) AS INTEGER) AS returning_customers_count,
       CAST(count(DISTINCT customer_id) FILTER (WHERE signed_amount < 0) AS INTEGER) AS refunded_customer_count,
       strftime(first_day_of_week, '%d.%m.%Y') || ' - ' || strftime(last_day_of_week, '%d.%m.%Y') AS period_name,
       CAST(week_of_year AS BIGINT) AS period_id,
       CAST(item_id AS BIGINT) AS item_id,
       CAST(round(sum(pay)) AS BIGINT) AS new_customers_revenue,
       CAST(round(sum(pay) FILTER (WHERE pay_cnt = 2)) AS BIGINT) AS returning_customers_revenue,
       CAST(count(DISTINCT customer_id) FILTER (WHERE signed_amount < 0) AS INTEGER) AS customers_refunded
FROM c GROUP BY fact_date, item_id, week_of_year, first_day_of_week, last_day_of_week
QUALIFY row_number() OVER (PARTITION BY week_of_year, first_day_of_week, last_day_of_week, item_id ORDER BY fact_date DESC) = 1
