WITH cells AS (
    SELECT row_id, origin,
           unnest(['age', 'fnlwgt', 'education_num', 'capital_gain', 'capital_loss', 'hours_per_week']) AS field,
           unnest([age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week])::DOUBLE AS value
    FROM census
), fitted AS (
    SELECT field, avg(value) AS mean, stddev_pop(value) AS deviation FROM cells WHERE origin = 'train' GROUP BY field
), scaled AS (
    SELECT row_id, origin, field, if(deviation = 0, 0 * value, (value - mean) / deviation) AS z
    FROM cells LEFT JOIN fitted USING (field)
)
SELECT row_id, origin,
       max(z) FILTER (field = 'age') AS age,
       max(z) FILTER (field = 'fnlwgt') AS fnlwgt,
       max(z) FILTER (field = 'education_num') AS education_num,
       max(z) FILTER (field = 'capital_gain') AS capital_gain,
       max(z) FILTER (field = 'capital_loss') AS capital_loss,
       max(z) FILTER (field = 'hours_per_week') AS hours_per_week
FROM scaled
GROUP BY row_id, origin
