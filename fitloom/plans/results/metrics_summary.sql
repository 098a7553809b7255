WITH
-- include: results/_scores.sql
SELECT model_id, count(*) AS n_rows,
       avg((miss = 0)::INTEGER) FILTER (split_name = 'train') AS train_acc,
       avg((miss = 0)::INTEGER) FILTER (split_name = 'val') AS val_acc,
       avg((miss = 0)::INTEGER) FILTER (split_name = 'test') AS test_acc,
       sqrt(avg(miss * miss) FILTER (split_name = 'train')) AS train_rmse,
       sqrt(avg(miss * miss) FILTER (split_name = 'val')) AS val_rmse,
       sqrt(avg(miss * miss) FILTER (split_name = 'test')) AS test_rmse
FROM scores
WHERE split_name IN ('train', 'val', 'test')
GROUP BY model_id
