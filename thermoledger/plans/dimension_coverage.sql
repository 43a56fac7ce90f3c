SELECT
    city,
    coalesce(r.n, 0) AS readings,
    coalesce(p.n, 0) AS countries,
    CASE
        WHEN r.n IS NULL THEN 'no_readings'
        WHEN p.n IS NULL THEN 'no_population'
        WHEN p.n = 1 THEN 'matched'
        ELSE 'ambiguous'
    END AS status
FROM (SELECT city, count(*) AS n FROM reading_history WHERE city IS NOT NULL GROUP BY city) AS r
FULL JOIN (SELECT city_p AS city, count(*) AS n FROM ({{latest_population}}) GROUP BY city_p) AS p
    USING (city)
