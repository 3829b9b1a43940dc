-- Dispersion within each profile tier (NULL tier is its own group).
with kept as (
    select entity_key, coalesce(nullif(category, ''), 'NA') as label
    from observations where entity_key is not null
),
counts as (
    select k.entity_key, p.tier, k.label, count(*)::double as n
    from kept k join entity_profiles p on p.entity_key = k.entity_key
    group by all
),
sq as (select entity_key, any_value(tier) as tier, sum(n * n) as s from counts group by entity_key),
dot as (
    select a.entity_key as id_a, b.entity_key as id_b, sum(a.n * b.n) as d
    from counts a join counts b
      on a.tier is not distinct from b.tier and a.label = b.label and a.entity_key < b.entity_key
    group by all
),
pairs as (
    select a.tier, greatest(a.s + b.s - 2 * coalesce(dot.d, 0), 0) as d2
    from sq a join sq b on a.tier is not distinct from b.tier and a.entity_key < b.entity_key
    left join dot on dot.id_a = a.entity_key and dot.id_b = b.entity_key
),
cnt as (select tier, count(*) as n from sq group by tier),
agg as (select tier, sum(sqrt(d2)) as total, max(sqrt(d2)) as mx from pairs group by tier)
select c.tier,
       c.n::bigint as n_entities,
       (c.n * (c.n - 1) // 2)::bigint as n_pairs,
       0.0::double as min_distance,
       coalesce(a.mx, 0.0)::double as max_distance,
       coalesce(a.total, 0.0)::double as total_distance,
       case when c.n >= 2 then coalesce(a.total, 0.0) / (c.n * (c.n - 1) // 2) end as avg_distance,
       case when c.n < 2 then null
            when coalesce(a.mx, 0.0) = 0 then 0.0::double
            else (coalesce(a.total, 0.0) / (c.n * (c.n - 1) // 2)) / a.mx end as normalized_avg_distance
from cnt c left join agg a on a.tier is not distinct from c.tier
