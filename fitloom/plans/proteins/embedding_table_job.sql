WITH
-- include: proteins/_elements.sql
SELECT record_id, 'feature_' || layer || '_' || position AS feature, (cohort = 'med')::INTEGER AS label,
       if(isnan(value), NULL, value) AS value
FROM elements
WHERE cohort IN ('low', 'med')
