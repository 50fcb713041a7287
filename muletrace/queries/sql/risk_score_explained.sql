-- uses: risk_score, signal_points
SELECT account_id, signal, points, risk_score
FROM (UNPIVOT risk_score ON COLUMNS('_flag$') INTO NAME flag VALUE fired)
JOIN signal_points ON flag = signal || '_flag'
WHERE fired = 1
