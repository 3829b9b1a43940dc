-- Dispersion within each profile segment.
with kept as (
    select obs_id, entity_key, coalesce(nullif(category, ''), 'NA') as label, source, observed_at
    from observations
    where entity_key is not null
),
base as (select entity_key, label, count(*)::double as n from kept group by all),
counts as (select p.segment, b.* from base b join entity_profiles p using (entity_key)),
sq as (
    select segment, entity_key, sum(n * n) as s from counts group by segment, entity_key
),
dot as (
    select a.segment, a.entity_key as id_a, b.entity_key as id_b, sum(a.n * b.n) as d
    from counts a join counts b on a.label = b.label and a.entity_key < b.entity_key and a.segment is not distinct from b.segment
    group by all
),
pairs as (
    select a.segment, a.entity_key as id_a, b.entity_key as id_b,
           greatest(a.s + b.s - 2 * coalesce(dot.d, 0), 0) as d2
    from sq a join sq b on a.entity_key < b.entity_key and a.segment is not distinct from b.segment
    left join dot on dot.id_a = a.entity_key and dot.id_b = b.entity_key and dot.segment is not distinct from a.segment
),
ents as (
    select segment, count(*) as n from sq group by segment
),
agg as (
    select segment, sum(sqrt(d2)) as total, max(sqrt(d2)) as mx from pairs group by segment
)
select e.segment, 
       e.n::bigint as n_entities,
       (e.n * (e.n - 1) // 2)::bigint as n_pairs,
       case when e.n >= 1 then 0.0::double end as min_distance,
       case when e.n >= 1 then coalesce(a.mx, 0.0) end as max_distance,
       coalesce(a.total, 0.0) as total_distance,
       case when e.n >= 2 then a.total / (e.n * (e.n - 1) // 2) end as avg_distance,
       case when e.n < 2 then null
            when coalesce(a.mx, 0.0) = 0 then 0.0
            else (a.total / (e.n * (e.n - 1) // 2)) / a.mx end as normalized_avg_distance
from ents e left join agg a on a.segment is not distinct from e.segment
