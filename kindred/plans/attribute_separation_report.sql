-- Mean distance of the pairs that share an attribute's value, and of the others.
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
profiles as (
    unpivot (
        select entity_key, coalesce(nullif(segment, ''), 'NA') as segment, coalesce(nullif(channel, ''), 'NA') as channel,
               coalesce(nullif(region_code, ''), 'NA') as region_code, coalesce(nullif(tier, ''), 'NA') as tier
        from entity_profiles
    ) on segment, channel, region_code, tier into name attribute value v
),
judged as (
    select a.attribute, a.v = b.v as same, sqrt(d2) as d
    from pairs join profiles a on a.entity_key = id_a join profiles b on b.entity_key = id_b and b.attribute = a.attribute
)
select attribute, count(*) filter (same) as n_same, avg(d) filter (same) as avg_same,
       count(*) filter (not same) as n_different, avg(d) filter (not same) as avg_different,
       avg(d) filter (not same) / nullif(avg(d) filter (same), 0) as separation
from judged group by attribute
