SELECT lower(rtrim(CASE WHEN strpos(email, '@') > 0 THEN substr(email, strpos(email, '@') + 1) ELSE email END)) AS domain,
       count(*) AS users FROM users GROUP BY 1 HAVING count(*) > 10
