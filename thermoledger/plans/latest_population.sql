SELECT country, city_p, population_m AS population
FROM ({{normalised_updates}})
QUALIFY row_number() OVER (
    PARTITION BY country, city_p
    ORDER BY updated_at_ts DESC NULLS LAST, population_m DESC NULLS LAST
) = 1
