SELECT upper(rtrim(content_type)) AS type_key, count(*) AS posts FROM posts GROUP BY 1
