WITH
-- include: proteins/_cohorts.sql
SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY row_id) AS position,
       cohort = 'low' OR position <= 50 AS selected
FROM cohorts
