-- uses: kpi_summary, risk_histogram, flagged_volume_by_day, fraud_rate_by_type, top_risky_accounts, rings_by_volume
SELECT 'kpi_summary' AS report, item, value
FROM (UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM kpi_summary) ON COLUMNS(*) INTO NAME item VALUE value)
UNION ALL SELECT 'risk_histogram', bin_start::VARCHAR, account_count FROM risk_histogram
UNION ALL SELECT 'flagged_volume_by_day', date::VARCHAR, flagged_volume FROM flagged_volume_by_day
UNION ALL SELECT 'fraud_rate_by_type', tx_type, fraud_rate_pct FROM fraud_rate_by_type
UNION ALL SELECT 'top_risky_accounts', account_id, risk_score FROM top_risky_accounts
UNION ALL SELECT 'rings_by_volume', community_id::VARCHAR, internal_amount FROM rings_by_volume
