WITH
-- include: proteins/_distances.sql
SELECT record_id, neighbor_id, distance FROM distances WHERE distance <= 3
