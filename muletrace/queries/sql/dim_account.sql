-- uses: account_community_stats, risk_score
SELECT * FROM account_community_stats JOIN risk_score USING (account_id)
