SELECT name_orig AS account_id, name_dest AS partner FROM tx_edges WHERE name_orig <> name_dest
UNION
SELECT name_dest, name_orig FROM tx_edges WHERE name_orig <> name_dest
