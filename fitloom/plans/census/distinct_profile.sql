WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY origin <> 'train', row_id) AS place FROM census
), cells AS (
    SELECT place,
           unnest(['age', 'workclass', 'fnlwgt', 'education', 'education_num', 'marital_status', 'occupation',
                   'relationship', 'race', 'sex', 'capital_gain', 'capital_loss', 'hours_per_week',
                   'native_country', 'income']) AS field,
           unnest([age::VARCHAR, workclass, fnlwgt::VARCHAR, education, education_num::VARCHAR, marital_status,
                   occupation, relationship, race, sex, capital_gain::VARCHAR, capital_loss::VARCHAR,
                   hours_per_week::VARCHAR, native_country, income]) AS value
    FROM ordered
), listed AS (
    SELECT field, value, row_number() OVER (PARTITION BY field ORDER BY min(place)) AS position
    FROM cells
    GROUP BY field, value
)
SELECT position,
       max(value) FILTER (field = 'age') AS age,
       max(value) FILTER (field = 'workclass') AS workclass,
       max(value) FILTER (field = 'fnlwgt') AS fnlwgt,
       max(value) FILTER (field = 'education') AS education,
       max(value) FILTER (field = 'education_num') AS education_num,
       max(value) FILTER (field = 'marital_status') AS marital_status,
       max(value) FILTER (field = 'occupation') AS occupation,
       max(value) FILTER (field = 'relationship') AS relationship,
       max(value) FILTER (field = 'race') AS race,
       max(value) FILTER (field = 'sex') AS sex,
       max(value) FILTER (field = 'capital_gain') AS capital_gain,
       max(value) FILTER (field = 'capital_loss') AS capital_loss,
       max(value) FILTER (field = 'hours_per_week') AS hours_per_week,
       max(value) FILTER (field = 'native_country') AS native_country,
       max(value) FILTER (field = 'income') AS income
FROM listed
GROUP BY position
