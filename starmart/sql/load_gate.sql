, lines AS (
    SELECT *, coalesce(CAST(business_date AS VARCHAR), 'history') AS load, coalesce(business_date, DATE '0001-01-01') AS load_date
    FROM staged_all
), named AS (
    SELECT load_date, 'item' AS kind, item_id AS id, ROW(coalesce('=' || item_name, ''), '') AS name FROM lines
    UNION ALL
    SELECT load_date, 'customer', customer_id, ROW(coalesce('=' || first_name, ''), coalesce('=' || last_name, '')) FROM lines
), conflicts AS (
    SELECT load_date, count(*) AS n
    FROM (SELECT kind, id, load_date, count(DISTINCT name) AS names FROM named GROUP BY kind, id, load_date
          QUALIFY load_date = min(load_date) OVER (PARTITION BY kind, id))
    WHERE names > 1 GROUP BY load_date
), repeated AS (
    SELECT load_date, count(*) AS n
    FROM (SELECT load_date, uniq_id FROM lines GROUP BY ALL HAVING count(DISTINCT batch_id) > 1) GROUP BY load_date
), counted AS (
    SELECT load, load_date, count(*) AS staged_lines,
           count(*) FILTER (WHERE uniq_id IS NULL OR date_time IS NULL OR city_id IS NULL OR customer_id IS NULL
                               OR item_id IS NULL) AS missing_values,
           count(*) FILTER (WHERE length(uniq_id) > 32 OR length(status) > 15 OR length(city_name) > 100
                               OR length(first_name) > 100 OR length(last_name) > 100 OR length(item_name) > 100) AS too_long,
           count(*) FILTER (WHERE (business_date IS NULL OR CAST(date_time AS DATE) = business_date)
                              AND CAST(date_time AS DATE) NOT IN (SELECT date_actual FROM d_calendar)) AS undated
    FROM lines GROUP BY ALL
)
SELECT load, staged_lines, missing_values, coalesce(repeated.n, 0) AS repeated_ids, too_long, undated,
       coalesce(conflicts.n, 0) AS name_conflicts,
       missing_values + coalesce(repeated.n, 0) + too_long + undated + coalesce(conflicts.n, 0) = 0 AS accepted
FROM counted LEFT JOIN repeated USING (load_date) LEFT JOIN conflicts USING (load_date)
