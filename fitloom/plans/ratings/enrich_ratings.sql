WITH
-- include: ratings/_ratings.sql
, named AS (
    SELECT movie_id, coalesce(string_agg(genre, '|' ORDER BY place) FILTER (flag = 1), '') AS genre_names
    FROM movies LEFT JOIN flags USING (movie_id)
    GROUP BY movie_id
)
SELECT rating_id, user_id, movie_id, rating, age_z, gender, occupation, genre_names
FROM ratings LEFT JOIN people USING (user_id) LEFT JOIN named USING (movie_id)
