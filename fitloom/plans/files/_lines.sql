lines AS (
    SELECT file_path, landed_at, unnest(texts) AS text, generate_subscripts(texts, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(decode(file_bytes, 'replace'), '\r?\n') AS texts FROM landed_files)
)
