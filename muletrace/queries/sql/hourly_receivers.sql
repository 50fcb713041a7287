SELECT name_orig AS account_id, step, count(DISTINCT name_dest) AS dest_count
FROM tx_edges
WHERE step IS NOT NULL
GROUP BY name_orig, step
