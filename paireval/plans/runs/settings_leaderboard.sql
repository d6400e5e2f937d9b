WITH
scores AS (
    SELECT run_id, max(eval_accuracy) AS score, last(eval_accuracy ORDER BY step) AS final_score
    FROM validations
    GROUP BY run_id
),
board AS (
    SELECT
        corpus, learning_rate, weight_decay, batch_size, fp16, count(*) AS n_runs,
        count(*) FILTER (final_score < 0.4::DOUBLE) AS n_collapsed,
        avg(score) AS mean_score,
        max(score) AS best_score,
        first(run_id ORDER BY score DESC, run_id) AS best_run_id
    FROM scores JOIN training_runs USING (run_id)
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY corpus ORDER BY best_score DESC, best_run_id))::INT AS place
FROM board
