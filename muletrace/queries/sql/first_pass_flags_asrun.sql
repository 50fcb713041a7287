-- uses: degrees, account_community_stats, drain_asrun, transfer_cashout_pairs_asrun, dense_community_asrun
SELECT *, 1 IN (fan_in_flag, drain_flag, transfer_cashout_flag, dense_community_flag) AS any_flag
FROM (
    SELECT *, (in_degree > 14)::INT AS fan_in_flag,
        (account_id IN (SELECT account_id FROM drain_asrun))::INT AS drain_flag,
        (account_id IN (SELECT account_id FROM transfer_cashout_pairs_asrun))::INT AS transfer_cashout_flag,
        coalesce(community_id IN (SELECT community_id FROM dense_community_asrun WHERE dense_flag = 1), false)::INT
            AS dense_community_flag
    FROM degrees JOIN account_community_stats USING (account_id)
)
