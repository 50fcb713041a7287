-- uses: community_transactions, dense_community
SELECT community_id, member_count,
    (
        SELECT count(*) FROM community_transactions
        WHERE from_community = community_id AND to_community = community_id
    ) AS internal_count,
    internal_amount, row_number() OVER (ORDER BY internal_amount DESC, community_id) AS volume_rank
FROM dense_community
