-- uses: accounts, community_transactions, dense_community
WITH inside AS (SELECT * FROM community_transactions WHERE from_community = to_community)
SELECT account_id, community_id, member_count,
    (SELECT coalesce(sum(exact_amount), 0) FROM inside WHERE name_orig = account_id)::DOUBLE AS sent_inside,
    (SELECT coalesce(sum(exact_amount), 0) FROM inside WHERE name_dest = account_id)::DOUBLE AS received_inside
FROM accounts
JOIN account_nodes USING (account_id)
JOIN dense_community USING (community_id)
