WITH
-- include: proteins/_elements.sql
SELECT layer, position, count(finite) AS n_values, count(*) - count(finite) AS n_bad,
       min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean, stddev_pop(finite) AS std
FROM (SELECT *, if(isfinite(value), value, NULL) AS finite FROM elements)
GROUP BY layer, position
