-- The rows of the enclosing statement's `timeline` with the end and flag that they should have.
SELECT
    *,
    min(active_from) OVER (
        PARTITION BY city ORDER BY epoch_us(active_from)
        RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ) AS right_to,
    row_number() OVER (
        PARTITION BY city
        ORDER BY active_from DESC, celsius DESC NULLS LAST, fahrenheit DESC NULLS LAST, id DESC
    ) = 1 AS right_flag
FROM timeline
WHERE city IS NOT NULL AND active_from IS NOT NULL
