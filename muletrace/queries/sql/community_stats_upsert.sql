-- uses: merge_transactions, community_stats
WITH recounted AS (
    SELECT sender.community_id, count(*) AS transaction_count,
        coalesce(sum(amount::DECIMAL(38, 2)), 0)::DOUBLE AS total_amount
    FROM merge_transactions
    JOIN account_nodes sender ON sender.account_id = name_orig
    JOIN account_nodes receiver ON receiver.account_id = name_dest
    WHERE sender.community_id = receiver.community_id
    GROUP BY sender.community_id
    HAVING count(*) > 1
)
SELECT recounted.*,
    CASE
        WHEN earlier.transaction_count IS NULL THEN 'inserted'
        WHEN recounted.transaction_count > earlier.transaction_count THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM recounted LEFT JOIN community_stats earlier USING (community_id)
