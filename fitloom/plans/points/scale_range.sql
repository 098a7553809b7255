WITH finite AS (
    SELECT point_id, if(isfinite(x), x, NULL) AS x, if(isfinite(y), y, NULL) AS y FROM points
)
SELECT point_id,
       (x - min(x) OVER ()) / coalesce(nullif(max(x) OVER () - min(x) OVER (), 0), 1) AS x_scaled,
       (y - min(y) OVER ()) / coalesce(nullif(max(y) OVER () - min(y) OVER (), 0), 1) AS y_scaled
FROM finite
