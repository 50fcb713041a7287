-- uses: partners, first_pass_flags
SELECT account_id, count(*) AS bad_neighbors
FROM partners
WHERE account_id NOT IN (SELECT account_id FROM first_pass_flags)
    AND partner IN (SELECT account_id FROM first_pass_flags)
GROUP BY account_id
HAVING count(*) >= 2
