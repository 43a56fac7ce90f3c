SELECT country, city_p, versions, updates, versions[1].population_m AS population
FROM (
    SELECT
        country,
        city_p,
        list(
            struct_pack(updated_at_ts, population_m)
            ORDER BY updated_at_ts DESC NULLS LAST, population_m DESC NULLS LAST
        ) AS versions,
        count(*) AS updates
    FROM ({{normalised_updates}})
    GROUP BY country, city_p
)
