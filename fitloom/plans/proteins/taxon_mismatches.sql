WITH
-- include: proteins/_fasta.sql
,
-- include: proteins/_pages.sql
SELECT response_id, record_no, requested_taxon, accession, tax_id, 'fasta' AS body_format
FROM fasta_records
WHERE mismatch
UNION ALL
SELECT response_id, record_no, requested_taxon, accession, tax_id::VARCHAR, 'json' FROM json_records WHERE mismatch
