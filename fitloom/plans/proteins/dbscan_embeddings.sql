WITH RECURSIVE
-- include: proteins/_distances.sql
, near AS MATERIALIZED (
    SELECT record_id, neighbor_id, count(*) OVER (PARTITION BY record_id) >= 4 AS core
    FROM distances
    WHERE distance <= 3.5
), reached(record_id, origin) AS (
    SELECT record_id, record_id FROM near WHERE core
    UNION
    SELECT near.record_id, origin
    FROM reached JOIN near ON neighbor_id = reached.record_id
    WHERE core AND origin < near.record_id
), clusters AS (
    SELECT record_id AS neighbor_id, dense_rank() OVER (ORDER BY min(origin)) AS cluster FROM reached GROUP BY record_id
)
SELECT record_id, count(*) AS n_neighbors,
       CASE WHEN core THEN 'core' WHEN min(cluster) IS NULL THEN 'noise' ELSE 'border' END AS role,
       coalesce(min(cluster), -1) AS cluster
FROM near LEFT JOIN clusters USING (neighbor_id)
GROUP BY record_id, core
