WITH
    marked AS (
        SELECT *, celsius IS DISTINCT FROM lag(celsius) OVER (PARTITION BY city ORDER BY since) AS differs
        FROM ({{temperature_points}})
    ),
    numbered AS (
        SELECT *, sum(differs::INT) OVER (PARTITION BY city ORDER BY since) AS run FROM marked
    )
SELECT
    city,
    min(since) AS active_from,
    lead(min(since)) OVER (PARTITION BY city ORDER BY run) AS active_to,
    max(celsius) AS celsius,
    count(*) AS times
FROM numbered
GROUP BY city, run
