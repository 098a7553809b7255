WITH epochs AS (
    SELECT * FROM epoch_logs QUALIFY row_number() OVER (PARTITION BY run_id, epoch_no ORDER BY log_id DESC) = 1
), watched AS (
    SELECT run_id, epoch_no, 'val_acc' AS monitor, 50 AS patience, val_acc AS value,
           if(isfinite(val_acc) AND val_acc > 0, val_acc, NULL) AS score
    FROM epochs
    UNION ALL
    SELECT run_id, epoch_no, 'val_loss', 10, val_loss, if(isfinite(val_loss), -val_loss, NULL) FROM epochs
), marked AS (
    SELECT *, row_number() OVER earlier AS place,
           coalesce(score > max(score) OVER earlier, score IS NOT NULL) AS improves
    FROM watched
    WINDOW earlier AS (PARTITION BY run_id, monitor ORDER BY epoch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), waited AS (
    SELECT *, place - max(if(improves, place, 0)) OVER (PARTITION BY run_id, monitor ORDER BY epoch_no) AS waiting
    FROM marked
), stopped AS (
    SELECT *, min(epoch_no) FILTER (waiting = patience) OVER (PARTITION BY run_id, monitor) AS stop_epoch FROM waited
)
SELECT run_id, monitor, stop_epoch,
       max(epoch_no) FILTER (improves) AS best_epoch, arg_max(value, epoch_no) FILTER (improves) AS best_value
FROM stopped
WHERE stop_epoch IS NULL OR epoch_no <= stop_epoch
GROUP BY run_id, monitor, stop_epoch
