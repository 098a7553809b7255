WITH
-- include: files/_lines.sql
, split AS (
    SELECT file_path, line_no, regexp_extract_all(split_part(text, '#', 1), '[^ \t]+') AS f
    FROM lines
    WHERE ends_with(file_path, '.dat')
), checked AS (
    SELECT *, len(f) = 2 AND list_bool_and([
               regexp_full_match(t, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
                   AND coalesce(isfinite(try_cast(t AS DOUBLE)), false) FOR t IN f]) AS ok
    FROM split
    WHERE len(f) > 0
)
SELECT file_path, line_no, ok, if(ok, f[1], NULL)::DOUBLE AS x, if(ok, f[2], NULL)::DOUBLE AS y
FROM checked
