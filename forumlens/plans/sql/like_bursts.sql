-- Question days with far more likes than the 28 days before explain.
with daily as (
  select question_id, cast(timezone('UTC', created_at) as date) as day, count(*) as likes
  from (select distinct l.id, l.question_id, t.created_at from question_likes l join question_like_times t on t.id = l.id where t.created_at is not null)
  group by all
),
judged as (select * from daily d where day >= (select min(day) from daily f where f.question_id = d.question_id) + 28),
history as (
  select j.question_id, j.day, j.likes, coalesce(h.likes, 0) as n
  from judged j cross join range(1, 29) as r(back) left join daily h on h.question_id = j.question_id and h.day = j.day - cast(back as integer)
),
usual as (select question_id, day, likes, median(n) as usual_likes from history group by all),
spreads as (
  select u.question_id, u.day, u.likes, u.usual_likes, median(abs(h.n - u.usual_likes)) as spread
  from usual u join history h on h.question_id = u.question_id and h.day = u.day group by all
)
select * from spreads where likes > usual_likes + 5 * greatest(spread, 1)
