WITH spellings AS (
    SELECT *, regexp_replace(spelling, (SELECT padding FROM patterns), '', 'g') AS bare
    FROM (SELECT coalesce(label, '') AS spelling, count(*) AS n_rows FROM native_pairs GROUP BY ALL)
)
SELECT
    s.spelling, n_rows, a.label AS by_alias, class_id AS by_map,
    if(regexp_full_match(bare, '[+-]?[0-9]{1,9}(\.0+)?'), try_cast(bare AS INT), NULL) AS by_integer
FROM spellings s
LEFT JOIN label_aliases a ON a.spelling = lower(bare)
LEFT JOIN classes ON class_name = s.spelling
