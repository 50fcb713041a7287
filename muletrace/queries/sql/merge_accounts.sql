-- uses: feed_transactions
SELECT account_id, community_id, 0 AS is_new FROM account_nodes
UNION ALL
SELECT account_id, NULL, 1
FROM (SELECT name_orig AS account_id FROM feed_transactions UNION SELECT name_dest FROM feed_transactions)
WHERE account_id NOT IN (SELECT account_id FROM account_nodes)
