-- uses: complete_transactions
SELECT *, DATE '2026-03-01' + (step - 1) // 24 AS date FROM complete_transactions WHERE step >= 1
