-- The warmest finite temperature per city and time, and until when it holds.
SELECT
    city,
    "timestamp" AS since,
    lead("timestamp", 1, TIMESTAMP '9999-12-31') OVER (PARTITION BY city ORDER BY "timestamp") AS till,
    max(celsius) AS celsius
FROM ({{utc_history}})
WHERE city IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(celsius)
GROUP BY city, "timestamp"
