-- Mean distance over unordered pairs.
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
ents as (select count(*) as n from sq)
select (e.n * (e.n - 1) // 2)::bigint as n_pairs,
       case when e.n >= 2 then (select sum(sqrt(d2)) from pairs) / (e.n * (e.n - 1) // 2) end as avg_distance
from ents e
