-- uses: accounts, fan_out, fan_in, drain_spec, transfer_cashout_accounts, ring_members, in_cycle_accounts
SELECT *
FROM (
    SELECT account_id,
        (account_id IN (SELECT account_id FROM fan_out))::INT AS fan_out_flag,
        (account_id IN (SELECT account_id FROM fan_in))::INT AS fan_in_flag,
        (account_id IN (SELECT account_id FROM drain_spec))::INT AS drain_flag,
        (account_id IN (SELECT account_id FROM transfer_cashout_accounts))::INT AS transfer_cashout_flag,
        (account_id IN (SELECT account_id FROM ring_members))::INT AS in_suspicious_ring_flag,
        (account_id IN (SELECT account_id FROM in_cycle_accounts))::INT AS in_cycle_flag
    FROM accounts
)
WHERE 1 IN (
    fan_out_flag, fan_in_flag, drain_flag, transfer_cashout_flag, in_suspicious_ring_flag, in_cycle_flag
)
