WITH
-- include: results/_scores.sql
, topped AS (
    SELECT *, list_max(logits)::DOUBLE AS top FROM scores WHERE split_name IS NOT NULL
)
SELECT model_id, split_name, count(*) AS n_rows,
       avg(top - logits[rating]::DOUBLE + ln(list_sum([exp(v::DOUBLE - top) FOR v IN logits]))) AS mean_loss
FROM topped
GROUP BY model_id, split_name
