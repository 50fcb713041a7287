-- uses: community_transactions
SELECT from_community AS community_id, count(*) AS transaction_count,
    coalesce(sum(exact_amount), 0)::DOUBLE AS total_amount
FROM community_transactions
WHERE from_community = to_community
GROUP BY from_community
HAVING count(*) > 1
