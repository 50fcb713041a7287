-- uses: community_transactions, dense_community
SELECT community_id, name_orig, name_dest, count(*) AS tx_count,
    coalesce(sum(exact_amount), 0)::DOUBLE AS volume, min(step) AS first_step, max(step) AS last_step
FROM community_transactions JOIN dense_community ON community_id = from_community
WHERE from_community = to_community
GROUP BY community_id, name_orig, name_dest
