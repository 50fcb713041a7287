-- uses: similar_senders, flagged_accounts
SELECT similar_id AS account_id, count(*) AS match_count, max(score) AS best_score
FROM (
    SELECT * FROM similar_senders
    WHERE account_id IN (SELECT account_id FROM flagged_accounts)
        AND similar_id NOT IN (SELECT account_id FROM flagged_accounts)
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY score DESC, similar_id) <= 10
)
GROUP BY similar_id
