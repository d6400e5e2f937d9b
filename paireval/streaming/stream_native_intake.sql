SELECT
    pair_id, e.corpus, e.premise, e.hypothesis, gold AS label_id,
    make_timestamp(epoch_us(annotated_at))::DATE AS annotated_on,
    CASE WHEN gold IS NULL THEN 'bad_label' WHEN is_empty THEN 'empty_text' ELSE 'accepted' END
        AS status
FROM examples e JOIN native_pairs USING (pair_id)
WHERE split = 'native_test'
