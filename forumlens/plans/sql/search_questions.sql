-- The ten best questions and replies for the three rarest words of each new title, by BM25.
with docs as (
  select row_number() over () as doc, kind, id, list_filter(regexp_split_to_array(lower(nfc_normalize(text)), '[^\p{L}\p{M}\p{N}]+'), lambda w: w <> '') as words
  from (
    select 'question' as kind, id, coalesce(title, '') || ' ' || coalesce(body, '') as text from (select distinct * from questions)
    union all
    select 'reply', id, coalesce(body, '') from (select distinct * from replies)
  )
),
sizes as (select count(*) as n_docs, avg(len(words)) as mean_length from docs),
postings as (
  select doc, any_value(kind) as kind, any_value(id) as id, word, count(*) as f, any_value(d) as d
  from (select doc, kind, id, len(words) as d, unnest(words) as word from docs) group by doc, word
),
frequency as (select word, count(*) as n from postings group by word),
asked as (
  select distinct seq, unnest(list_filter(regexp_split_to_array(lower(nfc_normalize(coalesce(title, ''))), '[^\p{L}\p{M}\p{N}]+'), lambda w: w <> '')) as word
  from question_imports
),
chosen as (
  select seq, word, n from asked left join frequency using (word)
  qualify row_number() over (partition by seq order by coalesce(n, 0), word) <= 3
),
scored as (
  select seq, doc, any_value(kind) as kind, any_value(id) as id,
         round(sum(ln(1 + (n_docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * d / mean_length)), 6) as score
  from chosen join postings using (word), sizes group by seq, doc
)
select seq, row_number() over (partition by seq order by score desc, kind, id) as rank, kind, id, score
from scored qualify rank <= 10
