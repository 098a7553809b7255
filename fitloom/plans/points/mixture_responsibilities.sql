WITH
-- include: points/_broad_mixture.sql
SELECT point_id, min(component) FILTER (log_weighted = top) AS component, max(log_density) AS log_density,
       max(r) FILTER (shares.component = 0) AS r0,
       max(r) FILTER (shares.component = 1) AS r1,
       max(r) FILTER (shares.component = 2) AS r2,
       max(r) FILTER (shares.component = 3) AS r3,
       max(r) FILTER (shares.component = 4) AS r4,
       max(r) FILTER (shares.component = 5) AS r5
FROM shares
GROUP BY point_id
