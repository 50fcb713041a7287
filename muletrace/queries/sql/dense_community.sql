-- uses: accounts, community_transactions
WITH sizes AS (
    SELECT community_id, count(*) AS member_count
    FROM accounts JOIN account_nodes USING (account_id)
    GROUP BY community_id
),
sent AS (
    SELECT from_community AS community_id,
        coalesce(sum(exact_amount) FILTER (from_community = to_community), 0) AS inside,
        coalesce(sum(exact_amount) FILTER (from_community IS DISTINCT FROM to_community), 0) AS outward
    FROM community_transactions
    GROUP BY from_community
)
SELECT community_id, member_count, inside::DOUBLE AS internal_amount, outward::DOUBLE AS outgoing_amount
FROM sizes JOIN sent USING (community_id)
WHERE member_count BETWEEN 3 AND 15 AND inside > 2 * outward
