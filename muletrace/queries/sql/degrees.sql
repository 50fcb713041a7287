SELECT account_id, count(*) FILTER (sent) AS out_degree, count(*) FILTER (NOT sent) AS in_degree
FROM (
    SELECT name_orig AS account_id, true AS sent FROM tx_edges
    UNION ALL
    SELECT name_dest, false FROM tx_edges
)
GROUP BY account_id
