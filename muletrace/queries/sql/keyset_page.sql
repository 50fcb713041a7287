SELECT *, row_number() OVER (ORDER BY tx_id)::INT AS page_position
FROM tx_edges
WHERE coalesce(tx_id > (SELECT max(tx_id) FROM tx_edges WHERE step BETWEEN 1 AND 24), true)
QUALIFY page_position <= 25000
