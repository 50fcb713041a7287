-- uses: risk_score
SELECT bin_start::INT AS bin_start, count(account_id) AS account_count,
    100 * count(account_id) / nullif((SELECT count(*) FROM risk_score), 0) AS share_pct
FROM range(0, 101, 10) AS bins (bin_start)
LEFT JOIN risk_score scores ON scores.risk_score // 10 * 10 = bin_start
GROUP BY bin_start
