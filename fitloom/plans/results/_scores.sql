scores AS (
    SELECT DISTINCT *, list_position(logits, list_max(logits)) - rating AS miss
    FROM model_scores
    WHERE rating BETWEEN 1 AND 5 AND len(logits) = 5 AND len([v FOR v IN logits IF isfinite(v)]) = 5
)
