used AS (
    SELECT *
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL AND rating BETWEEN 1 AND 5
      AND origin IN ('train', 'test')
), people AS (
    SELECT user_id, gender, occupation,
           (age - avg(age) OVER ()) / coalesce(nullif(stddev_pop(age) OVER (), 0), 1) AS age_z
    FROM viewers
), flags AS (
    SELECT movie_id, place, genre, flag
    FROM (SELECT movie_id, unnest(genre_flags) AS flag, generate_subscripts(genre_flags, 1) AS place FROM movies)
    JOIN (SELECT genre, row_number() OVER (ORDER BY genre_id) AS place FROM genres) USING (place)
)
