-- uses: risk_score
SELECT account_id, risk_score, row_number() OVER (ORDER BY risk_score DESC, account_id)::INT AS risk_rank
FROM risk_score
QUALIFY risk_rank <= 10
