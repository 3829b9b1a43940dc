-- Statistics of all N*N ordered distances: each unordered pair twice, N self pairs at 0.
with kept as (
    select obs_id, entity_key, coalesce(nullif(category, ''), 'NA') as label, source, observed_at
    from observations
    where entity_key is not null
),
counts as (
    select entity_key, label, count(*)::double as n from kept group by entity_key, label
),
sq as (
    select entity_key, sum(n * n) as s from counts group by entity_key
),
dot as (
    select a.entity_key as id_a, b.entity_key as id_b, sum(a.n * b.n) as d
    from counts a join counts b on a.label = b.label and a.entity_key < b.entity_key
    group by all
),
pairs as (
    select a.entity_key as id_a, b.entity_key as id_b,
           greatest(a.s + b.s - 2 * coalesce(dot.d, 0), 0) as d2
    from sq a join sq b on a.entity_key < b.entity_key
    left join dot on dot.id_a = a.entity_key and dot.id_b = b.entity_key
),
ents as (select count(*) as n from sq),
agg as (select sum(sqrt(d2)) as s1, sum(d2) as s2, max(sqrt(d2)) as mx from pairs)
select (e.n * e.n)::bigint as count,
       case when e.n >= 1 then 2 * coalesce(a.s1, 0) / (e.n * e.n) end as mean,
       case when e.n * e.n >= 2 then sqrt(greatest(
           (2 * coalesce(a.s2, 0) - (2 * coalesce(a.s1, 0)) * (2 * coalesce(a.s1, 0)) / (e.n * e.n))
           / (e.n * e.n - 1), 0)) end as stddev,
       case when e.n >= 1 then 0.0::double end as min,
       case when e.n >= 1 then coalesce(a.mx, 0.0) end as max
from ents e cross join agg a
