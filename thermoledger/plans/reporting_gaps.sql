SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
FROM (
    SELECT
        city,
        lag("timestamp") OVER (PARTITION BY city ORDER BY "timestamp") AS gap_start,
        "timestamp" AS gap_end
    FROM ({{utc_history}})
    WHERE city IS NOT NULL AND "timestamp" IS NOT NULL
)
WHERE gap_end > gap_start + INTERVAL 24 HOUR
