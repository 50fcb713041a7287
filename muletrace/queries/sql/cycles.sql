WITH RECURSIVE hops AS (
    SELECT * FROM tx_edges WHERE step IS NOT NULL AND amount >= 0
),
chains AS (
    SELECT [tx_id] AS tx_ids, [name_orig] AS account_ids, 1 AS hop_count,
        step AS first_step, step AS last_step, amount AS min_amount, name_dest AS holder
    FROM hops
    UNION ALL
    SELECT list_append(tx_ids, tx_id), list_append(account_ids, name_orig), hop_count + 1,
        first_step, step, least(min_amount, amount), name_dest
    FROM chains JOIN hops ON name_orig = holder AND step > last_step
    WHERE hop_count < 5
)
SELECT * EXCLUDE (holder) FROM chains WHERE hop_count >= 3 AND holder = account_ids[1]
