-- uses: transfer_cashout_pairs_asrun
SELECT * FROM transfer_cashout_pairs_asrun WHERE step_gap >= 0
