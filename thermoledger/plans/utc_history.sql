-- The stored history with its times in UTC, whatever the connection's zone.
SELECT * REPLACE (
    make_timestamp(epoch_us("timestamp")) AS "timestamp",
    make_timestamp(epoch_us(active_from)) AS active_from,
    make_timestamp(epoch_us(active_to)) AS active_to
)
FROM reading_history
