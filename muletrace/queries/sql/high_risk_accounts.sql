-- uses: risk_score_explained, risk_threshold
SELECT account_id, risk_score, string_agg(signal, ',' ORDER BY signal) AS signals, threshold
FROM risk_score_explained JOIN risk_threshold ON risk_score >= threshold
GROUP BY account_id, risk_score, threshold
