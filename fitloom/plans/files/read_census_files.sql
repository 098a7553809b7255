WITH
-- include: files/_lines.sql
, split AS (
    SELECT file_path, line_no, [nullif(trim(t, ' '), '') FOR t IN string_split(text, ',')] AS f
    FROM lines
    WHERE ends_with(file_path, 'census.txt') AND regexp_matches(text, '[^ \t]')
), checked AS (
    SELECT *, len(f) = 15 AND list_bool_and([
               f[i] IS NULL OR (regexp_full_match(f[i], '[+-]?\d+')
                   AND if(i = 3, try_cast(f[i] AS BIGINT), try_cast(f[i] AS INTEGER)) IS NOT NULL)
               FOR i IN [1, 3, 5, 11, 12, 13]]) AS ok
    FROM split
)
SELECT file_path, line_no, ok,
       if(ok, f[1], NULL)::INTEGER AS age,
       if(ok, f[2], NULL) AS workclass,
       if(ok, f[3], NULL)::BIGINT AS fnlwgt,
       if(ok, f[4], NULL) AS education,
       if(ok, f[5], NULL)::INTEGER AS education_num,
       if(ok, f[6], NULL) AS marital_status,
       if(ok, f[7], NULL) AS occupation,
       if(ok, f[8], NULL) AS relationship,
       if(ok, f[9], NULL) AS race,
       if(ok, f[10], NULL) AS sex,
       if(ok, f[11], NULL)::INTEGER AS capital_gain,
       if(ok, f[12], NULL)::INTEGER AS capital_loss,
       if(ok, f[13], NULL)::INTEGER AS hours_per_week,
       if(ok, f[14], NULL) AS native_country,
       if(ok, f[15], NULL) AS income
FROM checked
