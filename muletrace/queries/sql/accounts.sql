SELECT account_id, starts_with(account_id, 'M')::INT AS is_merchant
FROM (SELECT name_orig AS account_id FROM tx_edges UNION SELECT name_dest FROM tx_edges)
