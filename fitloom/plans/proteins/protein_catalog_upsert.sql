WITH
-- include: proteins/_fasta.sql
SELECT accession, response_id, tax_id, gene_name, sv, sequence, count(*) OVER (PARTITION BY accession) AS n_seen
FROM fasta_records
WHERE raw_header IS NULL
QUALIFY row_number() OVER (PARTITION BY accession ORDER BY fetched_at DESC, response_id DESC, record_no DESC) = 1
