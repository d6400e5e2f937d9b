SELECT corpus, split, premise, hypothesis, gold::BIGINT AS label
FROM examples
WHERE split <> 'native_test' AND gold IS NOT NULL AND NOT is_empty
