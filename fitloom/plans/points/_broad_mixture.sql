used AS (
    SELECT * FROM points WHERE isfinite(x) AND isfinite(y)
), spread AS (
    SELECT *, var_samp(x) OVER () AS vx, covar_samp(x, y) OVER () AS cxy, var_samp(y) OVER () AS vy,
           (SELECT min_by({'mx': x, 'my': y}, point_id, 6) FROM used) AS means
    FROM used
), densities AS (
    SELECT point_id, x, y, component,
           -ln(12 * pi()) - ln(vx * vy - cxy * cxy) / 2
           - (vy * pow(x - mx, 2) - 2 * cxy * (x - mx) * (y - my) + vx * pow(y - my, 2))
             / (vx * vy - cxy * cxy) / 2 AS log_weighted
    FROM (
        SELECT *, unnest(means, recursive := true), unnest(range(6))::INTEGER AS component
        FROM spread
        WHERE len(means) = 6 AND vx * vy - cxy * cxy > 1e-13 * vx * vy
    )
), topped AS (
    SELECT *, max(log_weighted) OVER (PARTITION BY point_id) AS top FROM densities
), shares AS (
    SELECT *, top + ln(sum(exp(log_weighted - top)) OVER (PARTITION BY point_id)) AS log_density,
           exp(log_weighted - log_density) AS r
    FROM topped
)
