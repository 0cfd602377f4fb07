WITH outcomes AS ${api_page_outcomes}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY dt, pull_id ORDER BY finished_at, page) AS place
    FROM outcomes
    WHERE page <> 1
), streaks AS (
    SELECT *, place - coalesce(
        max(place) FILTER (ok) OVER (PARTITION BY dt, pull_id ORDER BY place), 0) AS streak
    FROM numbered
)
SELECT dt, pull_id, bool_or(page = 1 AND outcomes.ok) AS first_page_ok,
    coalesce(max(streak), 0) AS longest_streak,
    arg_min(page, place) FILTER (streak = 3) AS tripped_page,
    NOT first_page_ok OR tripped_page IS NOT NULL AS aborted
FROM outcomes
LEFT JOIN streaks USING (dt, pull_id, page)
GROUP BY dt, pull_id
