SELECT id AS user_id, NOT coalesce(birth_date > (coalesce(CAST(registered_at AS DATE), DATE '2026-07-15') - INTERVAL 13 YEAR)::DATE, false) AS accepted,
  CASE WHEN birth_date > (coalesce(CAST(registered_at AS DATE), DATE '2026-07-15') - INTERVAL 13 YEAR)::DATE THEN 'under_13' END AS reason FROM users
