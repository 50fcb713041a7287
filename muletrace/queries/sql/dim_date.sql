-- uses: complete_transactions
SELECT step::INT AS date_key, strftime(moment, '%Y-%m-%d %H:%M:%S') AS datetime, moment::DATE AS date,
    hour(moment)::INT AS hour, dayname(moment) AS day_of_week
FROM (
    SELECT step, TIMESTAMP '2026-03-01 00:00:00' + to_hours(step - 1) AS moment
    FROM (SELECT unnest(generate_series(1, max(step))) AS step FROM complete_transactions)
)
