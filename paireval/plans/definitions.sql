-- The terms that the jobs' SQL statements share.
WITH
patterns AS (
    SELECT
        '[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'
            AS spaces,
        '^' || spaces || '|' || spaces || '$' AS padding
),
classes (class_id, class_name) AS (VALUES (0, 'entailment'), (1, 'neutral'), (2, 'contradiction')),
raw_examples AS (
    SELECT
        corpus, split, pair_id, premise, hypothesis, NULL::VARCHAR AS genre,
        CASE WHEN label IN (0, 1, 2) THEN label::INT END AS gold
    FROM benchmark_pairs
    UNION ALL
    SELECT
        corpus, 'native_test', pair_id, premise, hypothesis, genre,
        (SELECT label FROM label_aliases WHERE spelling = typed)
    FROM (
        SELECT *, lower(regexp_replace(label, (SELECT padding FROM patterns), '', 'g')) AS typed
        FROM native_pairs
    )
),
-- Each example twice: with single spaces only ('raw'), and in NFC too ('normalised').
text_forms AS (
    SELECT * REPLACE (
        if(form = 'raw', premise, nfc_normalize(premise)) AS premise,
        if(form = 'raw', hypothesis, nfc_normalize(hypothesis)) AS hypothesis
    )
    FROM (
        SELECT unnest(['raw', 'normalised']) AS form, * REPLACE (
            trim(regexp_replace(coalesce(premise, ''), spaces, ' ', 'g'), ' ') AS premise,
            trim(regexp_replace(coalesce(hypothesis, ''), spaces, ' ', 'g'), ' ') AS hypothesis
        )
        FROM (SELECT *, (SELECT spaces FROM patterns) AS spaces FROM raw_examples)
    )
),
worded AS (
    SELECT
        *,
        regexp_extract_all(premise, '[^ ]+') AS premise_words,
        regexp_extract_all(hypothesis, '[^ ]+') AS hypothesis_words,
        len(premise_words) AS n_premise,
        len(hypothesis_words) AS n_hypothesis,
        CASE
            WHEN n_premise + n_hypothesis <= 128 THEN premise_words
            WHEN n_premise <= n_hypothesis THEN premise_words[1:64]
            ELSE premise_words[1:128 - least(n_hypothesis, 64)]
        END AS kept_premise,
        hypothesis_words[1:128 - len(kept_premise)] AS kept_hypothesis
    FROM text_forms
),
examples AS (
    SELECT
        *,
        regexp_extract_all(premise, '\pL') AS premise_letters,
        regexp_extract_all(hypothesis, '\pL') AS hypothesis_letters,
        len([c FOR c IN premise_letters IF unicode(c) // 128 = 22])
            / greatest(len(premise_letters), 1) AS premise_ratio,
        len([c FOR c IN hypothesis_letters IF unicode(c) // 128 = 22])
            / greatest(len(hypothesis_letters), 1) AS hypothesis_ratio,
        (premise_ratio + hypothesis_ratio) / 2 AS pair_ratio,
        premise = '' OR hypothesis = '' AS is_empty
    FROM worded
    WHERE form = 'normalised'
),
published_sizes AS (
    SELECT corpus, split, sum(expected_rows)::BIGINT AS expected_rows
    FROM batch_manifest
    GROUP BY ALL
),
-- The frozen model's answer for both forms of each example.
word_weights AS (
    SELECT form, split, pair_id, if(is_shared, shared_weights, novel_weights) AS w
    FROM (
        SELECT
            form, split, pair_id, unnest(kept_hypothesis) AS word,
            unnest([list_contains(kept_premise, x) FOR x IN kept_hypothesis]) AS is_shared
        FROM worded
    )
    JOIN frozen_model USING (word)
),
model_answers AS (
    SELECT
        form, corpus, split, pair_id, gold,
        [coalesce(sum(w[1]), 0), coalesce(sum(w[2]), 0), coalesce(sum(w[3]), 0)] AS logits,
        (list_position(logits, list_max(logits)) - 1)::INT AS predicted
    FROM text_forms
    LEFT JOIN word_weights USING (form, split, pair_id)
    GROUP BY form, corpus, split, pair_id, gold
),
test_scores AS (
    SELECT
        corpus, split,
        count(*) FILTER (counts) AS n,
        round_even((100 * avg(is_right::INT) FILTER (counts))::DECIMAL(18, 11), 2) AS accuracy,
        CASE
            WHEN n < count(*) THEN 'bad_rows'
            WHEN round_even(avg(pair_ratio)::DECIMAL(18, 13), 4) < 0.9 THEN 'wrong_script'
        END AS failure
    FROM (
        SELECT
            corpus, split, pair_ratio,
            e.gold IS NOT NULL AND NOT is_empty AS counts, e.gold = predicted AS is_right
        FROM examples e JOIN model_answers USING (form, corpus, split, pair_id)
    )
    GROUP BY corpus, split
),
tested_corpora AS (
    SELECT
        corpus, native.failure, test.n AS n_test, coalesce(native.n, 0) AS n_native,
        test.accuracy AS benchmark_accuracy, native.accuracy AS native_accuracy
    FROM (FROM test_scores WHERE split = 'test') test
    LEFT JOIN (FROM test_scores WHERE split = 'native_test') native USING (corpus)
),
-- The stored logits of outside models.
attempts AS (
    SELECT
        *,
        CASE WHEN len(logits) = 3 AND len([x FOR x IN logits IF isfinite(x)]) = 3
            THEN (list_position(logits, list_max(logits)) - 1)::INT
        END AS predicted
    FROM model_logits
    QUALIFY row_number() OVER (PARTITION BY run_id, step, split, pair_id, attempt) = 1
),
latest_attempts AS (
    FROM attempts QUALIFY attempt = max(attempt) OVER (PARTITION BY run_id, step, split, pair_id)
),
scored AS (
    SELECT *, predicted = gold AS correct
    FROM latest_attempts
    JOIN raw_examples USING (split, pair_id)
    WHERE predicted IS NOT NULL AND gold IS NOT NULL
),
evaluations AS (
    SELECT
        run_id, step, split,
        count(*) AS n,
        count(*) FILTER (correct) AS n_correct,
        100 * n_correct / n AS accuracy,
        round_even(accuracy::DECIMAL(18, 11), 2) AS rounded_accuracy,
        (n_correct / n) * (1 - n_correct / n) / n AS variance,
        histogram(3 * gold + predicted) AS cells,
        [[coalesce(cells[3 * g + p], 0)::BIGINT FOR p IN [0, 1, 2]] FOR g IN [0, 1, 2]] AS confusion
    FROM scored
    GROUP BY run_id, step, split
),
class_scores AS (
    SELECT
        run_id, step, split, class_id,
        count(*) AS n,
        count(*) FILTER (gold = class_id) AS n_gold,
        count(*) FILTER (predicted = class_id) AS n_predicted,
        count(*) FILTER (correct AND gold = class_id) AS hits,
        n_gold + n_predicted > 0 AS occurs,
        if(hits = 0, 0, hits / n_predicted) AS precision_score,
        if(hits = 0, 0, hits / n_gold) AS recall_score,
        if(hits = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1_score
    FROM (SELECT *, unnest([0, 1, 2]) AS class_id FROM scored)
    GROUP BY run_id, step, split, class_id
),
validations AS (
    FROM trainer_log
    WHERE isfinite(eval_accuracy)
    QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY entry_id DESC) = 1
),
best_validations AS (
    FROM validations
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY eval_accuracy DESC, step) = 1
)
