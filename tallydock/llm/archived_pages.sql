-- What queries.archived_pages reads back from its archive, for DuckDB. Five hex digits are four of base32.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
           min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (CAST('0x' || substr(digest, 1 + place // 4 * 5, 5) AS BIGINT) >> (15 - place % 4 * 5)) % 32]
           FOR place IN range(32)], '') AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type,
       nullif(first_id, page_id) AS refers_to
FROM payloads
