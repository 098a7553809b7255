WITH used AS (
    SELECT * FROM points WHERE isfinite(x) AND isfinite(y)
)
SELECT a.point_id AS point_a, b.point_id AS point_b, a.set_id,
       sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
FROM used a JOIN used b ON a.set_id = b.set_id AND a.point_id < b.point_id
