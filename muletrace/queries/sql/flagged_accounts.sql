-- uses: first_pass_flags, guilt_by_association
SELECT account_id, 1 AS flagged_pass,
    fan_out_flag + fan_in_flag + drain_flag + transfer_cashout_flag + in_suspicious_ring_flag + in_cycle_flag
        AS signal_count
FROM first_pass_flags
UNION ALL
SELECT account_id, 2, 1 FROM guilt_by_association
