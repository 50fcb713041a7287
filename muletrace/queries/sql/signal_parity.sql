-- uses: risk_score, detect_asrun, signal_points
WITH compared AS (
    SELECT specified.flag, specified.fired AS ours, as_run.fired AS theirs
    FROM (UNPIVOT risk_score ON COLUMNS('_flag$') INTO NAME flag VALUE fired) specified
    JOIN (UNPIVOT detect_asrun ON COLUMNS('_flag$') INTO NAME flag VALUE fired) as_run
        ON specified.account_id = as_run.account_id
        AND specified.flag = replace(as_run.flag, 'dense_community', 'in_suspicious_ring')
)
SELECT signal,
    count(*) FILTER (ours = 1 AND theirs = 1) AS both_count,
    count(*) FILTER (ours = 1 AND theirs = 0) AS spec_only,
    count(*) FILTER (ours = 0 AND theirs = 1) AS asrun_only,
    count(*) FILTER (ours = 0 AND theirs = 0) AS neither_count
FROM signal_points LEFT JOIN compared ON flag = signal || '_flag'
WHERE signal NOT IN ('fan_out', 'in_cycle')
GROUP BY signal
