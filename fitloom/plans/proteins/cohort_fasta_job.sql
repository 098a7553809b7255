WITH
-- include: proteins/_cohorts.sql
,
-- include: proteins/_fasta.sql
SELECT row_id, response_id, record_no, cohort, taxonomy_id, accession, protein_name, gene_name, tax_id, raw_header,
       sequence, mismatch
FROM cohorts JOIN fasta_records ON requested_taxon = taxonomy_id
