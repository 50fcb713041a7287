-- uses: accounts, first_pass_flags, guilt_by_association, similar_to_flagged
SELECT *,
    10 * fan_out_flag + 10 * fan_in_flag + 15 * drain_flag + 15 * transfer_cashout_flag
    + 20 * in_suspicious_ring_flag + 10 * in_cycle_flag + 10 * guilt_by_association_flag
    + 10 * similar_to_flagged_flag AS risk_score
FROM (
    SELECT account_id,
        coalesce(fan_out_flag, 0) AS fan_out_flag,
        coalesce(fan_in_flag, 0) AS fan_in_flag,
        coalesce(drain_flag, 0) AS drain_flag,
        coalesce(transfer_cashout_flag, 0) AS transfer_cashout_flag,
        coalesce(in_suspicious_ring_flag, 0) AS in_suspicious_ring_flag,
        coalesce(in_cycle_flag, 0) AS in_cycle_flag,
        (account_id IN (SELECT account_id FROM guilt_by_association))::INT AS guilt_by_association_flag,
        (account_id IN (SELECT account_id FROM similar_to_flagged))::INT AS similar_to_flagged_flag
    FROM accounts LEFT JOIN first_pass_flags USING (account_id)
)
