WITH
-- include: proteins/_fasta.sql
SELECT requested_taxon, count(DISTINCT response_id) AS n_responses, count(*) FILTER (record_no IS NULL) AS n_empty,
       count(record_no) AS n_records, count(*) FILTER (mismatch) AS n_mismatches
FROM fasta_responses LEFT JOIN fasta_records USING (response_id, requested_taxon)
GROUP BY requested_taxon
