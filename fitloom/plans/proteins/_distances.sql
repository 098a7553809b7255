vectors AS (
    SELECT record_id, mean_representations['6']::DOUBLE[] AS vector
    FROM protein_embeddings
    WHERE len(vector) = 64 AND len([v FOR v IN vector IF isfinite(v)]) = 64
), distances AS (
    SELECT a.record_id, b.record_id AS neighbor_id, list_distance(a.vector, b.vector) AS distance
    FROM vectors a, vectors b
)
