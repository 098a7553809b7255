WITH cells AS (
    SELECT origin,
           unnest(['workclass', 'education', 'marital_status', 'occupation', 'relationship', 'race', 'sex',
                   'native_country', 'income']) AS field,
           trim(unnest([workclass, education, marital_status, occupation, relationship, race, sex,
                        native_country, income]), ' ') AS value
    FROM census
    WHERE origin IN ('train', 'test')
)
SELECT field, value,
       count(*) FILTER (origin = 'train') AS n_train,
       count(*) FILTER (origin = 'test') AS n_test,
       count(*) OVER (PARTITION BY field) AS n_distinct
FROM cells
WHERE value IS NOT NULL
GROUP BY field, value
