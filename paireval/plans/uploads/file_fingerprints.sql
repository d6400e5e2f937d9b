SELECT
    file_id, path, octet_length(content) AS size_bytes, sha256(content) AS sha256,
    if(content IS NULL, NULL, count(*) OVER (PARTITION BY content)) AS n_copies,
    if(row_number() OVER versions = 1, NULL, content IS DISTINCT FROM lag(content) OVER versions)
        AS changed
FROM uploaded_files
WINDOW versions AS (PARTITION BY path ORDER BY uploaded_at, file_id)
