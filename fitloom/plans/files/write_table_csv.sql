SELECT movie_id, nullif(movie_title, '') AS title, nullif(release_date, '') AS release_date, nullif(info_url, '') AS url
FROM movies
