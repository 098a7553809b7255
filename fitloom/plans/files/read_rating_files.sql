WITH
-- include: files/_lines.sql
,
-- include: files/_rating_lines.sql
SELECT file_path, line_no, ok, if(ok, user_id, NULL) AS user_id, if(ok, movie_id, NULL) AS movie_id,
       if(ok, rating, NULL) AS rating, if(ok, rated_at, NULL) AS rated_at
FROM rating_lines
