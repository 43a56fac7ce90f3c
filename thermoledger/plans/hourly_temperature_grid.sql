SELECT city, hour, since AS measured_at, celsius
FROM ({{temperature_points}})
JOIN generate_series(TIMESTAMP '2023-12-28', TIMESTAMP '2024-01-12 23:00:00', INTERVAL 1 HOUR) AS h(hour)
    ON since <= hour AND hour < till
