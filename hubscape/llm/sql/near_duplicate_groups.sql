-- Components of the documents whose sets of five-word shingles have a Jaccard similarity of at least 0.75.
with recursive texts as (
    select doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) as words
    from documents
),
shingles as (
    select distinct doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') for i in range(1, greatest(len(words) - 3, 2))]) as shingle
    from texts
    where len(words) > 0
),
sizes as (
    select doc_id, count(shingle) as n_shingles from documents left join shingles using (doc_id) group by doc_id
),
overlaps_by_pair as (
    select a.doc_id as one, b.doc_id as other, count(*) as common
    from shingles a join shingles b using (shingle)
    group by all
),
links as (
    select one, other
    from overlaps_by_pair join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
),
reachable as (
    select doc_id, doc_id as reached from documents
    union
    select doc_id, other from reachable join links on one = reached
)
select doc_id, n_shingles, min(reached) as component_id, doc_id = min(reached) as kept
from reachable join sizes using (doc_id)
group by doc_id, n_shingles
