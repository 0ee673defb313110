-- Questions merged into the lowest id reached through shared titles, with the rows that move.
with recursive titled as (select distinct id, title from questions where id is not null and title is not null),
links as (select distinct a.id as a, b.id as b from titled a join titled b using (title)),
reached as (select a as id, a as other from links union select r.id, l.b from reached r join links l on l.a = r.other),
groups as (select id as question_id, min(other) as kept_id from reached group by id having min(other) < id)
select question_id, kept_id,
       (select count(distinct f.id) from question_follows f where f.question_id = g.question_id) as moved_follows,
       (select count(distinct l.id) from question_likes l where l.question_id = g.question_id) as moved_likes,
       (select count(distinct r.id) from replies r where r.question_id = g.question_id) as moved_replies
from groups g
