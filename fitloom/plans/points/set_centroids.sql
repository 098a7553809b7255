WITH centred AS (
    SELECT *, avg(x) OVER (PARTITION BY set_id) AS mean_x, avg(y) OVER (PARTITION BY set_id) AS mean_y
    FROM points
    WHERE isfinite(x) AND isfinite(y)
)
SELECT set_id, count(*) AS n_points, avg(x) AS centre_x, avg(y) AS centre_y,
       sum(pow(x - mean_x, 2) + pow(y - mean_y, 2)) AS sse
FROM centred
GROUP BY set_id
