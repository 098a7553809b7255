WITH
-- include: files/_lines.sql
, latest AS (
    SELECT [nullif(t, '') FOR t IN string_split(text, '|')] AS f,
           try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS INTEGER) AS age
    FROM lines
    WHERE ends_with(file_path, 'viewers.psv') AND regexp_full_match(text, '[+-]?\d+\|([+-]?\d+)?(\|[^|]*){3}')
      AND user_id IS NOT NULL AND (f[2] IS NULL OR age IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY landed_at DESC, file_path DESC, line_no DESC) = 1
)
SELECT user_id, age, f[3] AS gender, f[4] AS occupation, f[5] AS zip_code,
       if(user_id IN (SELECT user_id FROM viewers), 'updated', 'inserted') AS action
FROM latest
UNION ALL
SELECT *, 'kept' FROM viewers WHERE user_id NOT IN (SELECT user_id FROM latest)
