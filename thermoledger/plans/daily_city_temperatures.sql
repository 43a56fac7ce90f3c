SELECT
    city,
    "timestamp"::DATE AS day,
    count(*) AS readings,
    min(celsius) AS min_celsius,
    max(celsius) AS max_celsius,
    avg(celsius) AS mean_celsius,
    last(celsius ORDER BY "timestamp", celsius) AS last_celsius
FROM ({{utc_history}})
WHERE city IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(celsius)
GROUP BY ALL
