-- How many pairs of each user's reply partners are partners themselves.
with stored as (select distinct id, parent_id, user_id from replies),
edges as (
  select distinct r.user_id as a, p.user_id as b from stored r join stored p on p.id = r.parent_id where r.user_id <> p.user_id
),
partners as (select a, b from edges union select b, a from edges),
counts as (select a, count(*) as n from partners group by a),
linked as (
  select x.a, count(*) as n from partners x join partners y on y.a = x.a and y.b > x.b join partners z on z.a = x.b and z.b = y.b group by x.a
)
select c.a as user_id, c.n as partners, coalesce(l.n, 0) as linked_pairs,
       case when c.n > 1 then coalesce(l.n, 0) / (c.n * (c.n - 1) / 2) end as closeness
from counts c left join linked l on l.a = c.a
