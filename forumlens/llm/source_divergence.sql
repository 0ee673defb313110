-- Every source against the others of its language, and its most typical terms, by smoothed term shares.
with docs as (
  select doc_id, coalesce(lang, '') as lang, coalesce(source, '') as source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') as words
  from documents
),
words as (select doc_id, lang, source, unnest(words) as term from docs),
kept as (select lang, term from words group by lang, term having count(distinct doc_id) >= 10),
per_group as (select lang, source, term, count(*) as n from words join kept using (lang, term) group by lang, source, term),
sizes as (select lang, count(*) as v from kept group by lang),
groups as (select distinct lang, source from docs),
filled as (
  select g.lang, g.source, k.term, coalesce(p.n, 0) as n,
         sum(coalesce(p.n, 0)) over (partition by g.lang, g.source) as total,
         sum(coalesce(p.n, 0)) over (partition by g.lang, k.term) as n_lang,
         sum(coalesce(p.n, 0)) over (partition by g.lang) as total_lang
  from groups g join kept k using (lang) left join per_group p using (lang, source, term)
),
shares as (
  select f.lang, f.source, f.term, f.n,
         1 + (1000000000::hugeint * (n + 2)) // (total + 2 * v) as p,
         1 + (1000000000::hugeint * (n_lang + 2)) // (total_lang + 2 * v) as q
  from filled f join sizes using (lang)
),
pairs as (
  select a.lang, a.source, b.source as item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) as value
  from shares a join shares b on a.lang = b.lang and a.term = b.term and a.source <> b.source
  group by all
),
parts as (
  select a.lang, a.source, 'pair' as part, b.source as item, coalesce(p.value, 0) as value
  from groups a join groups b on a.lang = b.lang and a.source <> b.source
  left join pairs p on p.lang = a.lang and p.source = a.source and p.item = b.source
  union all
  select lang, source, 'term', term, (p - q) * (p - q) // (p + q) from shares where n > 0 and p > q
)
select lang, source, part, item, cast(value as bigint) as value,
       cast(row_number() over (partition by lang, source, part order by value desc, item) as integer) as rank
from parts
qualify part = 'pair' or rank <= 10
