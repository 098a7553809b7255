WITH finals AS (
    SELECT * FROM epoch_logs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY epoch_no DESC, log_id DESC) = 1
)
SELECT sweep_id, count(*) OVER (PARTITION BY sweep_id) AS n_candidates, run_id, param, param_value, epoch_no, val_acc
FROM finals
WHERE sweep_id IS NOT NULL AND isfinite(val_acc)
QUALIFY row_number() OVER (PARTITION BY sweep_id ORDER BY val_acc DESC, run_id) = 1
