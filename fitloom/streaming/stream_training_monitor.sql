WITH epochs AS (
    SELECT * FROM epoch_logs QUALIFY row_number() OVER (PARTITION BY run_id, epoch_no ORDER BY log_id DESC) = 1
), bests AS (
    SELECT run_id, epoch_no AS best_epoch, val_loss AS best_loss
    FROM epochs
    WHERE isfinite(val_loss)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY val_loss, epoch_no) = 1
)
SELECT run_id, count(*) AS n_epochs, max(epoch_no) AS last_epoch, best_epoch, best_loss,
       count(*) FILTER (best_epoch IS NULL OR epoch_no > best_epoch) AS since_best, since_best >= 10 AS stalled
FROM epochs LEFT JOIN bests USING (run_id)
GROUP BY run_id, best_epoch, best_loss
