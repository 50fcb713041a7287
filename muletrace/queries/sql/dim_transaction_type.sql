-- uses: complete_transactions
SELECT row_number() OVER (ORDER BY tx_type)::INT AS type_key, tx_type AS type_name
FROM (SELECT DISTINCT tx_type FROM complete_transactions)
