WITH
-- include: proteins/_cohorts.sql
,
-- include: proteins/_fasta.sql
,
-- include: proteins/_pages.sql
SELECT row_id, taxonomy_id, cohort, EXISTS (FROM protein_responses WHERE requested_taxon = taxonomy_id) AS requested
FROM cohorts
WHERE NOT EXISTS (FROM fasta_records WHERE requested_taxon = taxonomy_id)
  AND NOT EXISTS (FROM json_pages WHERE requested_taxon = taxonomy_id AND n_results > 0)
