-- uses: accounts, partners, first_pass_flags
WITH RECURSIVE states AS (
    SELECT 0 AS iteration, account_id,
        CASE WHEN account_id IN (SELECT account_id FROM first_pass_flags) THEN 0 END AS since
    FROM accounts
    UNION ALL
    SELECT own.iteration + 1, own.account_id,
        coalesce(own.since, CASE WHEN 2 * count(other.since) > count(partner) THEN own.iteration + 1 END)
    FROM states own
    LEFT JOIN partners ON partners.account_id = own.account_id
    LEFT JOIN states other ON other.account_id = partner
    WHERE own.iteration < 10
    GROUP BY own.iteration, own.account_id, own.since
)
SELECT account_id, since AS labelled_round FROM states WHERE iteration = 10 AND since IS NOT NULL
