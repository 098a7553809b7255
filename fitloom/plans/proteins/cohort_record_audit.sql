WITH
-- include: proteins/_cohorts.sql
,
-- include: proteins/_fasta.sql
SELECT row_id, taxonomy_id, cohort, count(DISTINCT response_id) AS n_responses, count(record_no) AS n_records,
       count(raw_header) AS n_unparsed, count(*) FILTER (mismatch) AS n_mismatches
FROM cohorts
LEFT JOIN fasta_responses ON requested_taxon = taxonomy_id
LEFT JOIN fasta_records USING (response_id)
GROUP BY row_id, taxonomy_id, cohort
