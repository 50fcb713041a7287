-- uses: community_transactions, dense_community
SELECT *, row_number() OVER (ORDER BY volume DESC, from_community, to_community) AS volume_rank
FROM (
    SELECT from_community, to_community, count(*) AS tx_count,
        coalesce(sum(exact_amount), 0)::DOUBLE AS volume
    FROM community_transactions
    WHERE from_community <> to_community
        AND from_community IN (SELECT community_id FROM dense_community)
        AND to_community IN (SELECT community_id FROM dense_community)
    GROUP BY ALL
)
