-- Step sequences that at least twenty users take within their first ten actions.
with recursive actions as (
  select distinct a.user_id, a.kind, a.id, a.question_id, t.created_at
  from (
    select 'follow' as kind, id, user_id, question_id from question_follows
    union all select 'like', id, user_id, question_id from question_likes
    union all select 'reply', id, user_id, question_id from replies
  ) a join (
    select 'follow' as kind, * from question_follow_times
    union all select 'like', * from question_like_times
    union all select 'reply', * from reply_times
  ) t on t.kind = a.kind and t.id = a.id
  where a.user_id is not null and t.created_at is not null
),
early as (
  select user_id, kind || ' ' || question_id as step, row_number() over (partition by user_id order by created_at, kind, id) as n
  from actions qualify n <= 10
),
common as (select step from early group by step having count(distinct user_id) >= 20),
steps as (select * from early where step in (select step from common)),
paths as (
  select user_id, step as path, n, cast(1 as bigint) as length from steps
  union all
  select p.user_id, p.path || ' > ' || s.step, s.n, p.length + 1 from paths p join steps s on s.user_id = p.user_id and s.n > p.n
)
select path, length, count(distinct user_id) as users from paths group by path, length having count(distinct user_id) >= 20
