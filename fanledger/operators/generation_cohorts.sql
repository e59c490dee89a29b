SELECT CASE WHEN year(u.birth_date) > 2000 THEN 'Gen Z' WHEN year(u.birth_date) >= 1981 THEN 'Millennials' ELSE 'Gen X' END AS generation,
       count(DISTINCT s.user_id) AS active_users, CAST(round(avg(s.agreed_price), 6) AS DECIMAL(14,6)) AS avg_price
FROM subscriptions s JOIN users u ON u.id = s.user_id WHERE lower(rtrim(s.status)) = 'activa' GROUP BY 1
