SELECT * FROM (
    VALUES ('fan_out', 10), ('fan_in', 10), ('drain', 15), ('transfer_cashout', 15),
        ('in_suspicious_ring', 20), ('in_cycle', 10), ('guilt_by_association', 10), ('similar_to_flagged', 10)
) AS weights (signal, points)
