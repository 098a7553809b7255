WITH used AS (
    SELECT * FROM points WHERE isfinite(x) AND isfinite(y)
), centres AS (
    SELECT set_id, avg(x) AS x, avg(y) AS y FROM used GROUP BY set_id
), found AS (
    SELECT point_id, set_id, (
               SELECT min({'distance': sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)), 'id': b.set_id})
               FROM centres b
           ) AS nearest
    FROM used a
)
SELECT point_id, set_id, nearest.id AS nearest_set_id, nearest.distance AS distance FROM found
