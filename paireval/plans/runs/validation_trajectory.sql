SELECT
    run_id, step, epoch, eval_accuracy, eval_macro_f1, eval_loss,
    eval_accuracy - lag(eval_accuracy) OVER so_far AS accuracy_change,
    max(eval_accuracy) OVER so_far AS best_so_far,
    coalesce(eval_accuracy > max(eval_accuracy) OVER earlier, true) AS improved
FROM validations
WINDOW
    so_far AS (PARTITION BY run_id ORDER BY step),
    earlier AS (PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
