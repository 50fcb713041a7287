WITH receivers AS (
    SELECT name_orig, name_dest, count(*) OVER (PARTITION BY name_orig) AS size
    FROM (SELECT DISTINCT name_orig, name_dest FROM tx_edges)
    QUALIFY size >= 2
)
SELECT a.name_orig AS account_id, b.name_orig AS similar_id, count(*) AS shared_count,
    count(*) / (a.size + b.size - count(*)) AS score
FROM receivers a JOIN receivers b ON a.name_dest = b.name_dest AND a.name_orig <> b.name_orig
GROUP BY a.name_orig, b.name_orig, a.size, b.size
HAVING score >= 0.4::DOUBLE
