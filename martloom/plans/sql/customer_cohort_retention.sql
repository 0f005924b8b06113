WITH {warehouse_first_load}, {customer_months},
sizes AS (SELECT first_period, count(DISTINCT customer_id) AS cohort_size FROM customer_months GROUP BY first_period)
SELECT m.first_period AS cohort_period, m.report_period,
       CAST((CAST(substr(m.report_period, 1, 4) AS INTEGER) * 12 + CAST(substr(m.report_period, 6, 2) AS INTEGER))
          - (CAST(substr(m.first_period, 1, 4) AS INTEGER) * 12 + CAST(substr(m.first_period, 6, 2) AS INTEGER)) AS INTEGER)
           AS months_since,
       s.cohort_size, count(*) AS n_active
FROM customer_months m JOIN sizes s USING (first_period)
GROUP BY m.first_period, m.report_period, s.cohort_size
