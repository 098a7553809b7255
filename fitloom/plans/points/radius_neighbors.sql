WITH used AS (
    SELECT * FROM points WHERE isfinite(x) AND isfinite(y)
)
SELECT a.point_id, b.point_id AS neighbor_id,
       sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance, distance < 15 AS inside
FROM used a JOIN used b ON b.x BETWEEN a.x - 16 AND a.x + 16
WHERE distance <= 15
