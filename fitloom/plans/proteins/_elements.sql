elements AS (
    SELECT record_id, cohort, layer,
           (generate_subscripts(vector, 1) - 1)::INTEGER AS position, unnest(vector)::DOUBLE AS value
    FROM (
        SELECT record_id, cohort,
               unnest(map_keys(mean_representations)) AS layer, unnest(map_values(mean_representations)) AS vector
        FROM protein_embeddings
    )
)
