WITH timeline AS ({{utc_history}})
SELECT
    id,
    city,
    active_from,
    right_to AS active_to,
    right_flag AS active_flag,
    stored.active_to AS old_active_to,
    stored.active_flag AS old_active_flag
FROM ({{right_links}}) AS stored
WHERE right_to IS DISTINCT FROM stored.active_to OR right_flag IS DISTINCT FROM stored.active_flag
