SELECT post_id, count(*) AS rows_estimate FROM reactions GROUP BY 1
HAVING count(*) > 0.001 * (SELECT count(*) FROM reactions)
