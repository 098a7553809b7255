WITH
-- include: proteins/_cohorts.sql
,
-- include: proteins/_fasta.sql
, usable AS (
    SELECT accession, cohort
    FROM protein_embeddings
    WHERE len(mean_representations['6']) = 64 AND len([v FOR v IN mean_representations['6'] IF isfinite(v)]) = 64
)
SELECT c.cohort, c.taxonomy_id, count(DISTINCT r.accession) AS n_proteins, count(DISTINCT e.accession) AS n_embedded,
       count(DISTINCT e.accession) FILTER (e.cohort <> c.cohort) AS n_conflicting
FROM cohorts c
LEFT JOIN fasta_records r ON r.requested_taxon = c.taxonomy_id
LEFT JOIN usable e ON e.accession = r.accession
WHERE c.taxonomy_id IS NOT NULL
GROUP BY c.cohort, c.taxonomy_id
