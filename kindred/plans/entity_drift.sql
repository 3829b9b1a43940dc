-- Distance between each entity's January and March count vectors.
with kept as (
    select entity_key, coalesce(nullif(category, ''), 'NA') as label,
           date_trunc('month', observed_at at time zone 'UTC')::date as month
    from observations
    where entity_key is not null and observed_at is not null
),
a as (
    select entity_key, label, count(*)::double as n from kept where month = date '2026-01-01' group by all
),
b as (
    select entity_key, label, count(*)::double as n from kept where month = date '2026-03-01' group by all
),
cells as (
    select coalesce(a.entity_key, b.entity_key) as entity_key, coalesce(a.n, 0) as na, coalesce(b.n, 0) as nb
    from a full outer join b on a.entity_key = b.entity_key and a.label = b.label
)
select entity_key, sum(na)::bigint as n_from, sum(nb)::bigint as n_to, sqrt(sum((na - nb) * (na - nb))) as drift
from cells group by entity_key
