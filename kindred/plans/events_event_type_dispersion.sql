-- How different users are in their mix of event types.
-- Squared distances come from |a|^2 + |b|^2 - 2 a.b over features both entities have.
with counts as (
    select user_id as entity_key, 'event' as attr, coalesce(nullif(event_type, ''), 'NA') as label,
           count(*)::double as n
    from events where user_id is not null group by all
),
ents as (
    select distinct entity_key from counts
),
sq as (
    select e.entity_key, coalesce(sum(c.n * c.n), 0.0) as s
    from ents e left join counts c on c.entity_key = e.entity_key
    group by e.entity_key
),
dot as (
    select a.entity_key as id_a, b.entity_key as id_b, sum(a.n * b.n) as d
    from counts a join counts b
      on a.attr = b.attr and a.label = b.label and a.entity_key < b.entity_key
    group by all
),
pairs as (
    select greatest(a.s + b.s - 2 * coalesce(dot.d, 0), 0) as d2
    from sq a join sq b on a.entity_key < b.entity_key
    left join dot on dot.id_a = a.entity_key and dot.id_b = b.entity_key
),
cnt as (select count(*) as n from sq),
agg as (select sum(sqrt(d2)) as total, max(sqrt(d2)) as mx from pairs)
select c.n::bigint as n_entities,
       (c.n * (c.n - 1) // 2)::bigint as n_pairs,
       case when c.n >= 1 then 0.0::double end as min_distance,
       case when c.n >= 1 then coalesce(a.mx, 0.0)::double end as max_distance,
       coalesce(a.total, 0.0)::double as total_distance,
       case when c.n >= 2 then a.total / (c.n * (c.n - 1) // 2) end as avg_distance,
       case when c.n < 2 then null
            when coalesce(a.mx, 0.0) = 0 then 0.0::double
            else (a.total / (c.n * (c.n - 1) // 2)) / a.mx end as normalized_avg_distance
from cnt c cross join agg a
