SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, count(DISTINCT id) AS accounts, list_sort(list(DISTINCT id)) AS user_ids
FROM users GROUP BY 1 HAVING count(DISTINCT id) >= 2
