SELECT strftime("timestamp", '%Y-%m-%d') AS "timestamp", country, city, population, celsius, fahrenheit
FROM (
    SELECT *
    FROM ({{utc_history}})
    WHERE city IS NOT NULL AND active_flag AND "timestamp" > TIMESTAMP '2024-01-10'
    QUALIFY row_number() OVER (
        PARTITION BY city
        ORDER BY "timestamp" DESC, celsius DESC NULLS LAST, fahrenheit DESC NULLS LAST
    ) = 1
)
LEFT JOIN ({{latest_population}}) ON city = city_p
