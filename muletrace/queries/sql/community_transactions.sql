SELECT tx_edges.*, amount::DECIMAL(38, 2) AS exact_amount,
    sender.community_id AS from_community, receiver.community_id AS to_community
FROM tx_edges
LEFT JOIN account_nodes sender ON sender.account_id = name_orig
LEFT JOIN account_nodes receiver ON receiver.account_id = name_dest
