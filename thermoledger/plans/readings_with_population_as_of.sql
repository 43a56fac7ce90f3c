SELECT id, city, "timestamp", celsius, country, population
FROM ({{utc_history}}) AS reading
LEFT JOIN ({{population_history}}) AS place
    ON city = city_p
    AND place.active_from <= "timestamp"
    AND "timestamp" < coalesce(place.active_to, 'infinity')
WHERE city IS NOT NULL AND "timestamp" IS NOT NULL
