SELECT * FROM tx_edges WHERE COLUMNS(*) IS NOT NULL
