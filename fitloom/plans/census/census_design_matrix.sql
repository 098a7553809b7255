WITH used AS (
    SELECT *,
           coalesce(trim(income, ' ') IN ('>50K', '>50K.'), false) AS label,
           [age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week] AS numbers
    FROM census
    WHERE origin IN ('train', 'test') AND list_count(numbers) = 6
), numbers AS (
    SELECT row_id, unnest(range(6)) AS slot,
           unnest(['age', 'fnlwgt', 'education_num', 'capital_gain', 'capital_loss', 'hours_per_week']) AS feature,
           unnest(numbers)::DOUBLE AS value, origin, label
    FROM used
), categories AS (
    SELECT row_id, origin, label, unnest(range(8)) AS field_no,
           unnest(['workclass', 'education', 'marital_status', 'occupation', 'relationship', 'race', 'sex',
                   'native_country']) AS field,
           trim(unnest([workclass, education, marital_status, occupation, relationship, race, sex,
                        native_country]), ' ') AS category
    FROM used
)
SELECT * FROM numbers WHERE value <> 0
UNION ALL
SELECT row_id, 5 + dense_rank() OVER (ORDER BY field_no, category), field || '_' || category, 1, origin, label
FROM categories
WHERE category IS NOT NULL
