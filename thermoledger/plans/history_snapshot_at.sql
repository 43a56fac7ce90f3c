SELECT id, city, celsius, fahrenheit, active_from, active_to
FROM ({{utc_history}})
WHERE city IS NOT NULL
    AND active_from <= TIMESTAMP '2024-01-05 12:00:00'
    AND coalesce(active_to, 'infinity') > TIMESTAMP '2024-01-05 12:00:00'
