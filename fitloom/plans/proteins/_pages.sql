json_pages AS (
    SELECT *, if(json_type(page, '$.results') = 'ARRAY', json_array_length(page, '$.results'), NULL) AS n_results
    FROM (SELECT DISTINCT *, if(json_valid(body), body, NULL) AS page FROM protein_responses WHERE body_format = 'json')
), json_results AS (
    SELECT response_id, requested_taxon, unnest(results) AS r, generate_subscripts(results, 1)::INTEGER AS record_no
    FROM (SELECT *, json_extract(page, '$.results[*]') AS results FROM json_pages WHERE n_results > 0)
), json_records AS (
    SELECT response_id, record_no, requested_taxon,
           r ->> '$.primaryAccession' AS accession,
           r ->> '$.uniProtkbId' AS entry_name,
           r ->> '$.proteinDescription.recommendedName.fullName.value' AS protein_name,
           coalesce(array_to_string(
               [g FOR g IN json_extract_string(r, '$.genes[*].geneName.value') IF g <> ''], ', '), '') AS gene_names,
           r ->> '$.organism.scientificName' AS organism,
           (r ->> '$.organism.taxonId')::BIGINT AS tax_id,
           (r ->> '$.sequence.length')::INTEGER AS seq_length,
           tax_id IS DISTINCT FROM requested_taxon AS mismatch
    FROM json_results
)
