-- For each hot cell, all hot cells that it can reach by steps to a neighbour.
-- uses: position_heatmap
WITH RECURSIVE hot AS (
    SELECT cell_y AS y, cell_x AS x, alerts FROM position_heatmap WHERE n_events >= 5 AND 2 * alerts >= n_events
),
reached AS (
    SELECT y AS cell_y, x AS cell_x, y, x, alerts FROM hot
    UNION
    SELECT cell_y, cell_x, h.y, h.x, h.alerts FROM reached r JOIN hot h ON abs(h.y - r.y) <= 1 AND abs(h.x - r.x) <= 1
)
SELECT
    cell_y,
    cell_x,
    first(y ORDER BY y, x) AS hotspot_y,
    first(x ORDER BY y, x) AS hotspot_x,
    count(*) AS hotspot_cells,
    sum(alerts)::BIGINT AS hotspot_alerts
FROM reached
GROUP BY ALL
