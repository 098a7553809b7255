WITH used AS (
    SELECT * FROM points WHERE isfinite(x) AND isfinite(y)
), centres AS (
    SELECT x, y, (row_number() OVER (ORDER BY point_id) - 1)::INTEGER AS cluster FROM used QUALIFY cluster < 6
), found AS (
    SELECT x, y, (
               SELECT min({'squared': (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y), 'cluster': b.cluster})
               FROM centres b
           ) AS nearest
    FROM used a
)
SELECT nearest.cluster AS cluster, count(*) AS n_points, avg(x) AS mean_x, avg(y) AS mean_y, sum(nearest.squared) AS sse
FROM found
GROUP BY nearest.cluster
