WITH
-- include: ratings/_ratings.sql
SELECT rating_id, row_number() OVER (ORDER BY rated_at, rating_id) AS position,
       if(position <= 4 * count(*) OVER () // 5, 'train', 'val') AS split
FROM used
WHERE origin = 'train'
