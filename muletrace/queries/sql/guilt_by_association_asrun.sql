-- uses: partners, first_pass_flags_asrun
SELECT account_id, count(*) AS bad_neighbors
FROM partners
WHERE account_id IN (SELECT account_id FROM first_pass_flags_asrun WHERE NOT any_flag)
    AND partner IN (SELECT account_id FROM first_pass_flags_asrun WHERE any_flag)
GROUP BY account_id
HAVING count(*) >= 2
