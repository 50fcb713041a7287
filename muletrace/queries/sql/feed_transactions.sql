SELECT DISTINCT * FROM tx_feed WHERE name_orig IS NOT NULL AND name_dest IS NOT NULL
