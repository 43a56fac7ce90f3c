WITH
    history AS ({{utc_history}}),
    deleted AS (SELECT * FROM history WHERE celsius < -90 OR celsius > 60 OR isnan(celsius)),
    timeline AS (
        SELECT * FROM history
        WHERE city IN (SELECT city FROM deleted) AND id NOT IN (SELECT id FROM deleted)
    )
SELECT id, 'delete' AS change, city, celsius, active_from, active_to, active_flag FROM deleted
UNION ALL
SELECT id, 'update', city, celsius, active_from, right_to, right_flag
FROM ({{right_links}})
WHERE right_to IS DISTINCT FROM active_to OR right_flag IS DISTINCT FROM active_flag
