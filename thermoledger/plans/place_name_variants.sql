SELECT kind, spelling, name, count(*) AS updates, count(*) OVER (PARTITION BY kind, name) AS variants
FROM (
    SELECT 'city' AS kind, city AS spelling FROM population_updates
    UNION ALL SELECT 'country', country FROM population_updates
)
JOIN ({{normalised_names}}) USING (spelling)
GROUP BY kind, spelling, name
