-- What the archives hold for each page. Base32 spells five bits of the digest with each letter.
with payloads as (
    select page_id, coalesce(html, '') as payload, min(page_id) over (partition by coalesce(html, '')) as first_id,
        unhex(sha1(coalesce(html, '')))::bit::varchar as digest_bits
    from pages
)
select page_id, strlen(payload) as payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || digest_bits[i:i + 4])::int + 1] for i in range(1, 160, 5)], ''
    ) as payload_digest,
    if(page_id = first_id, 'response', 'revisit') as record_type,
    nullif(first_id, page_id) as refers_to
from payloads
