rating_lines AS (
    SELECT file_path, line_no, string_split(text, chr(9)) AS f,
           try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS movie_id,
           try_cast(f[3] AS INTEGER) AS rating, try_cast(f[4] AS BIGINT) AS rated_at,
           regexp_full_match(text, '[+-]?\d+(\t[+-]?\d+){3}')
               AND list_count([user_id, movie_id, rating, rated_at]) = 4 AND rating BETWEEN 1 AND 5 AS ok
    FROM lines
    WHERE ends_with(file_path, 'ratings.tsv') AND regexp_matches(text, '[^ \t]')
)
