WITH s AS (SELECT strftime(start_date, '%Y-%m') AS cohort, start_date, end_date FROM subscriptions),
m AS (SELECT CAST(range AS INTEGER) AS m FROM range(0, 13)),
x AS (SELECT s.cohort, m.m, count(*) AS cohort_size,
             count(*) FILTER (WHERE s.end_date >= CAST(s.start_date + to_months(m.m) AS DATE)) AS retained
      FROM s, m GROUP BY 1, 2)
SELECT cohort, m AS months_after, cohort_size, retained, retained / cohort_size AS retention FROM x
