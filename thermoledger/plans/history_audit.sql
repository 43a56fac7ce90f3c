WITH timeline AS ({{utc_history}})
SELECT *, gap_rows = 0 AND overlap_rows = 0 AND stale_flags = 0 AND flagged = 1 AS sound
FROM (
    SELECT
        city,
        count(*) AS versions,
        count(*) FILTER (active_to < coalesce(right_to, 'infinity')) AS gap_rows,
        count(*) FILTER (coalesce(active_to, 'infinity') > right_to) AS overlap_rows,
        count(*) FILTER (active_flag) AS flagged,
        count(*) FILTER (active_flag AND right_to IS NOT NULL) AS stale_flags
    FROM ({{right_links}})
    GROUP BY city
)
