-- uses: signal_points, risk_score_explained
WITH caught AS (
    SELECT signal, count(account_id) AS caught
    FROM signal_points LEFT JOIN risk_score_explained USING (signal)
    GROUP BY signal
),
pairs AS (
    SELECT a.signal AS signal_a, b.signal AS signal_b, a.caught AS count_a, b.caught AS count_b,
        (
            SELECT count(*) FROM risk_score_explained x JOIN risk_score_explained y USING (account_id)
            WHERE x.signal = a.signal AND y.signal = b.signal
        ) AS both_count
    FROM caught a JOIN caught b ON a.signal <= b.signal
)
SELECT *, both_count / nullif(count_a + count_b - both_count, 0) AS overlap FROM pairs
