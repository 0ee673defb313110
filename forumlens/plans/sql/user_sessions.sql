-- Visits of each user, ended by 30 idle minutes.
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
marked as (
  select *, coalesce(created_at - lag(created_at) over w >= interval 30 minutes, true) as is_new
  from actions window w as (partition by user_id order by created_at, kind, id)
),
visits as (select *, count(*) filter (is_new) over (partition by user_id order by created_at, kind, id rows unbounded preceding) as visit from marked)
select user_id, min(created_at) as started_at, max(created_at) as ended_at, count(*) filter (kind = 'like') as likes,
       count(*) filter (kind = 'follow') as follows, count(*) filter (kind = 'reply') as replies
from visits group by user_id, visit
