WITH
-- include: points/_broad_mixture.sql
, means AS (
    SELECT component, sum(r) AS mass, avg(r) AS weight,
           sum(r * x) / nullif(sum(r), 0) AS mean_x, sum(r * y) / nullif(sum(r), 0) AS mean_y
    FROM shares
    GROUP BY component
)
SELECT component, mass, weight, mean_x, mean_y,
       sum(r * pow(x - mean_x, 2)) / mass + 1e-6 AS var_x,
       sum(r * (x - mean_x) * (y - mean_y)) / mass AS cov_xy,
       sum(r * pow(y - mean_y, 2)) / mass + 1e-6 AS var_y,
       sum(log_density) AS log_likelihood
FROM shares JOIN means USING (component)
GROUP BY component, mass, weight, mean_x, mean_y
