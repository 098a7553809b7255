WITH
-- include: files/_lines.sql
,
-- include: files/_rating_lines.sql
SELECT file_path, line_no, user_id, movie_id, rating, rated_at, gender, occupation, movie_title
FROM rating_lines LEFT JOIN viewers USING (user_id) LEFT JOIN movies USING (movie_id)
WHERE ok
