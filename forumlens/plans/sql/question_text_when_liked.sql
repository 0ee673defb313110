-- Every timed like of a stored question with the question's text at that time.
with liked as (
  select distinct l.id, l.question_id, t.created_at
  from question_likes l join question_like_times t on t.id = l.id
  where t.created_at is not null and l.question_id in (select id from questions)
),
edits as (
  select distinct seq, id, title, body, saved_at from question_saves
  where id is not null and title is not null and body is not null and user_id is not null
),
seen as (
  select l.id as like_id, l.question_id, e.seq as save_seq, e.title, e.body
  from liked l left join edits e on e.id = l.question_id and e.saved_at <= l.created_at
  qualify row_number() over (partition by l.id order by e.saved_at desc nulls last, e.seq desc) = 1
)
select like_id, question_id, save_seq, title, body from seen where save_seq is not null
union all
select s.like_id, s.question_id, null, q.title, q.body
from seen s join (select distinct id, title, body from questions) q on q.id = s.question_id
where s.save_seq is null
