-- uses: risk_histogram, risk_score
WITH peak AS (
    SELECT bin_start FROM risk_histogram ORDER BY account_count DESC, bin_start LIMIT 1
),
valleys AS (
    SELECT bin_start FROM risk_histogram
    WINDOW bins AS (ORDER BY bin_start)
    QUALIFY account_count < lag(account_count) OVER bins AND account_count <= lead(account_count) OVER bins
)
SELECT threshold, (SELECT bin_start FROM peak) AS peak_bin,
    (SELECT count(*) FROM risk_score scores WHERE scores.risk_score >= threshold) AS high_risk_accounts,
    (SELECT count(*) FROM risk_score) AS total_accounts
FROM (
    SELECT coalesce(min(bin_start), 100) AS threshold FROM valleys WHERE bin_start > (SELECT bin_start FROM peak)
)
