WITH cells AS (
    SELECT record_id, unnest(range(64))::INTEGER AS position, unnest(mean_representations['6'])::DOUBLE AS value
    FROM protein_embeddings
    WHERE len(mean_representations['6']) = 64 AND len([v FOR v IN mean_representations['6'] IF isfinite(v)]) = 64
)
SELECT a.position AS i, b.position AS j, count(*) AS n_rows, covar_samp(a.value, b.value) AS covariance
FROM cells a JOIN cells b USING (record_id)
GROUP BY a.position, b.position
HAVING count(*) > 1
