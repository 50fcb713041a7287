-- uses: node_similarity, flagged_accounts_asrun
SELECT account_id, count(*) AS match_count, max(score) AS best_score
FROM node_similarity
WHERE account_id NOT IN (SELECT account_id FROM flagged_accounts_asrun)
    AND similar_id IN (SELECT account_id FROM flagged_accounts_asrun)
GROUP BY account_id
