WITH dated AS (
    SELECT
        country,
        city_p,
        max(population_m) AS population,
        try_strptime(
            regexp_extract(updated_at_ts, '^\s*(\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?)', 1),
            '%Y-%m-%dT%H:%M:%S'
        ) AS active_from
    FROM ({{normalised_updates}})
    GROUP BY ALL
)
SELECT *, lead(active_from) OVER place AS active_to, lead(active_from) OVER place IS NULL AS active_flag
FROM dated
WHERE active_from IS NOT NULL
WINDOW place AS (PARTITION BY country, city_p ORDER BY active_from)
