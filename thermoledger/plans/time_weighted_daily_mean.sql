SELECT
    city,
    midnight::DATE AS day,
    sum(seconds) AS covered_seconds,
    sum(celsius * seconds) / sum(seconds) AS mean_celsius
FROM (
    SELECT
        *,
        (epoch_us(least(till, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(since, midnight))) / 1e6
            AS seconds
    FROM ({{temperature_points}})
    JOIN generate_series(TIMESTAMP '2023-12-28', TIMESTAMP '2024-01-12', INTERVAL 1 DAY) AS d(midnight)
        ON since < midnight + INTERVAL 1 DAY AND till > midnight
)
GROUP BY city, midnight
