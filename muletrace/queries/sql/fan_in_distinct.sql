SELECT name_dest AS account_id, count(DISTINCT name_orig) AS source_count, count(*) AS tx_count
FROM tx_edges
GROUP BY name_dest
HAVING source_count > 14
