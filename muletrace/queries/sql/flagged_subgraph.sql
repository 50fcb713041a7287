-- uses: flagged_accounts
SELECT tx_id, name_orig, name_dest, step, tx_type, amount
FROM tx_edges
WHERE name_orig IN (SELECT account_id FROM flagged_accounts)
    AND name_dest IN (SELECT account_id FROM flagged_accounts)
