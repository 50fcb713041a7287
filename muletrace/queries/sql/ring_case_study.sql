-- uses: rings_by_volume, community_transactions, cycles, transfer_cashout_tx
SELECT community_id, tx_id,
    CASE
        WHEN from_community = to_community THEN 'internal'
        WHEN from_community = community_id THEN 'outgoing'
        ELSE 'incoming'
    END AS flow,
    name_orig, name_dest, step, tx_type, amount,
    (tx_id IN (SELECT unnest(tx_ids) FROM cycles))::INT AS in_cycle_flag,
    (tx_id IN (SELECT tx_id FROM transfer_cashout_tx))::INT AS transfer_cashout_flag
FROM rings_by_volume JOIN community_transactions ON community_id IN (from_community, to_community)
WHERE volume_rank <= 3
