WITH
-- include: ratings/_ratings.sql
, cells AS (
    SELECT origin, unnest(['user_id', 'movie_id', 'gender', 'occupation']) AS field,
           unnest([user_id::VARCHAR, movie_id::VARCHAR, gender, occupation]) AS value
    FROM used LEFT JOIN viewers USING (user_id)
)
SELECT field, value, count(*) FILTER (origin = 'train') AS n_train, count(*) FILTER (origin = 'test') AS n_test,
       CASE WHEN n_test = 0 THEN 'zero_fill' WHEN n_train = 0 THEN 'drop' ELSE 'keep' END AS action
FROM cells
WHERE value IS NOT NULL
GROUP BY field, value
