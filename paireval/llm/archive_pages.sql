WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digits,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest
    FROM pages
)
SELECT page_id, payload_bytes,
    -- Five hexadecimal digits make four of base 32.
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + (('0x' || substr(digits, 1 + 5 * (i // 4), 5))::BIGINT >> (15 - 5 * (i % 4))) % 32
        ] FOR i IN range(32)
    ], '') AS payload_digest,
    if(page_id = latest, 'response', 'revisit') AS record_type,
    nullif(latest, page_id) AS refers_to
FROM payloads
