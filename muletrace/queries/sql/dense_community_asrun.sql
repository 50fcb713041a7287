-- uses: community_transactions, community_stats
WITH cashouts AS (
    SELECT community_id, total_amount, coalesce(sum(exact_amount), 0) AS cashed, count(tx_id) AS cashout_count
    FROM community_stats
    LEFT JOIN community_transactions ON from_community = community_id AND tx_type = 'CASH_OUT'
    GROUP BY ALL
)
SELECT community_id, total_amount, cashed::DOUBLE AS out_amount, cashout_count,
    (total_amount::DECIMAL(38, 2) > 10 * cashed AND cashout_count BETWEEN 3 AND 15)::INT AS dense_flag
FROM cashouts
