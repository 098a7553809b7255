fasta_responses AS (
    SELECT DISTINCT * FROM protein_responses WHERE body_format = 'fasta'
), fasta_lines AS (
    SELECT response_id, requested_taxon, fetched_at,
           regexp_replace(unnest(texts), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS line,
           generate_subscripts(texts, 1) AS line_no
    FROM (SELECT *, string_split(body, chr(10)) AS texts FROM fasta_responses)
), fasta_entries AS (
    SELECT response_id, requested_taxon, fetched_at, record_no,
           arg_min(line, line_no)[2:] AS header,
           coalesce(string_agg(line, '' ORDER BY line_no) FILTER (line NOT LIKE '>%'), '') AS sequence
    FROM (
        SELECT *, (count(*) FILTER (line LIKE '>%') OVER (PARTITION BY response_id ORDER BY line_no))::INTEGER AS record_no
        FROM fasta_lines
    )
    WHERE record_no > 0
    GROUP BY response_id, requested_taxon, fetched_at, record_no
), fasta_records AS (
    SELECT response_id, record_no, requested_taxon, fetched_at,
           nullif(h.db, '') AS db, nullif(h.accession, '') AS accession, nullif(h.entry_name, '') AS entry_name,
           nullif(h.protein_name, '') AS protein_name, nullif(h.organism, '') AS organism,
           nullif(h.tax_id, '') AS tax_id, nullif(h.gene_name, '') AS gene_name, nullif(h.pe, '') AS pe,
           nullif(h.sv, '') AS sv, if(h.db <> '', NULL, header) AS raw_header, sequence,
           h.tax_id IS DISTINCT FROM requested_taxon::VARCHAR AS mismatch
    FROM (
        SELECT *, regexp_extract(
                   header,
                   '^(\w+)\|(\w+)\|([^\s\v]+)[\s\v]+(.+?)[\s\v]+OS=(.+?)[\s\v]+OX=(\d+)[\s\v]+GN=([^\s\v]+)[\s\v]+PE=(\d+)[\s\v]+SV=(\d+)',
                   ['db', 'accession', 'entry_name', 'protein_name', 'organism', 'tax_id', 'gene_name', 'pe', 'sv']) AS h
        FROM fasta_entries
    )
)
