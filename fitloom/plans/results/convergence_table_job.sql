WITH
-- include: files/_lines.sql
, numbers AS (
    SELECT file_path, line_no, [
               if(regexp_full_match(t, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *'), try_cast(t AS DOUBLE), NULL)
               FOR t IN string_split(text, ',')] AS f
    FROM lines
    WHERE ends_with(file_path, '_sweep.csv')
)
SELECT file_path, line_no, unnest(['train', 'test']) AS split,
       regexp_extract(file_path, '([^/]*)_sweep\.csv$', 1) AS config,
       f[1]::BIGINT AS max_iter, unnest(f[2:]) AS accuracy
FROM numbers
WHERE len(f) = 3 AND len([v FOR v IN f IF isfinite(v)]) = 3 AND f[1] BETWEEN 1 AND 1e15 AND f[1] = floor(f[1])
