SELECT DISTINCT *, DATE '2026-03-01' + (step - 1) // 24 AS date
FROM (SELECT * EXCLUDE (batch_no) FROM tx_feed WHERE COLUMNS(*) IS NOT NULL)
WHERE step >= 1
