-- Users who follow, then like, then reply within a week of the same follow.
with actions as (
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
follows as (select distinct user_id, created_at from actions where kind = 'follow'),
likes as (select distinct f.user_id, f.created_at as start, l.created_at
          from follows f join actions l on l.kind = 'like' and l.user_id = f.user_id
           and l.created_at > f.created_at and l.created_at <= f.created_at + interval 168 hours),
replies_after as (select distinct l.user_id from likes l join actions r on r.kind = 'reply' and r.user_id = l.user_id
            and r.created_at > l.created_at and r.created_at <= l.start + interval 168 hours),
reached as (select (select count(distinct user_id) from follows) as a, (select count(distinct user_id) from likes) as b, (select count(*) from replies_after) as c)
select cast(1 as bigint) as step, 'follow' as action, a as users, a - b as stopped from reached
union all select 2, 'like', b, b - c from reached
union all select 3, 'reply', c, c from reached
