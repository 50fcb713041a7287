-- uses: delivered_lines
SELECT fields[1] AS step, fields[2] AS tx_type, fields[3] AS amount,
    fields[4] AS name_orig, fields[5] AS old_balance_orig, fields[6] AS new_balance_orig,
    fields[7] AS name_dest, fields[8] AS old_balance_dest, fields[9] AS new_balance_dest
FROM delivered_lines
WHERE fate IN ('loaded', 'missing_account')
