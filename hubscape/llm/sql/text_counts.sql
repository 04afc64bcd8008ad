-- The counts and the fixed rules of the quality job.
with texts as (
    select doc_id, coalesce(text, '') as text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words
    from documents
),
windows as (
    select doc_id, unnest(range(1, len(words) - 6)) as start,
        unnest([array_to_string(words[i:i + 7], ' ') for i in range(1, len(words) - 6)]) as wording
    from texts
),
repeated as (
    select doc_id, unnest(range(start, start + 8)) as place
    from (select * from windows qualify count(*) over (partition by doc_id, wording) > 1)
),
counts as (
    select doc_id, len(words) as n_words, coalesce(length(array_to_string(words, '')), 0) as word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) as n_symbols,
        [line for line in string_split(text, chr(10)) if regexp_matches(line, '[^\x20\x09-\x0D]')] as lines,
        (select count(distinct place) from repeated where repeated.doc_id = texts.doc_id) as n_repeat_words
    from texts
)
select doc_id, n_words, word_chars, n_symbols, len(lines) - len(list_distinct(lines)) as n_dup_lines, n_repeat_words,
    n_words < 20 or 100 * n_repeat_words > 30 * n_words as base_failed
from counts
