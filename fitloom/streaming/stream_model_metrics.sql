WITH
-- include: results/_scores.sql
SELECT model_id, scored_at::DATE AS day, count(*) AS n_rows,
       avg((miss = 0)::INTEGER) AS accuracy, sqrt(avg(miss * miss)) AS rmse
FROM scores
GROUP BY model_id, scored_at::DATE
