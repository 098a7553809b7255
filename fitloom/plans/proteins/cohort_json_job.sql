WITH
-- include: proteins/_cohorts.sql
,
-- include: proteins/_pages.sql
SELECT row_id, response_id, record_no, cohort, accession, entry_name, protein_name, gene_names, organism, tax_id,
       seq_length, mismatch
FROM cohorts JOIN json_records ON requested_taxon = taxonomy_id
