-- uses: accounts, community_stats
SELECT account_id, community_id,
    transaction_count AS community_transaction_count, total_amount AS community_total_amount
FROM accounts
LEFT JOIN account_nodes USING (account_id)
LEFT JOIN community_stats USING (community_id)
