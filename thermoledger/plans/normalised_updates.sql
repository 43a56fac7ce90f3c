-- The updates that name a city, with normalised names.
SELECT countries.name AS country, cities.name AS city_p, population_m, updated_at_ts
FROM population_updates
JOIN ({{normalised_names}}) AS cities ON cities.spelling = city
LEFT JOIN ({{normalised_names}}) AS countries ON countries.spelling = population_updates.country
WHERE cities.name != ''
