-- Squared differences of every label's counts, added up over all pairs of entities.
with kept as (
    select obs_id, entity_key, coalesce(nullif(category, ''), 'NA') as label, source, observed_at
    from observations
    where entity_key is not null
),
counts as (
    select entity_key, label, count(*)::double as n from kept group by entity_key, label
),
ents as (select distinct entity_key from counts),
wide as (
    select e.entity_key, l.label, coalesce(c.n, 0) as n
    from ents e cross join (select distinct label from counts) l
    left join counts c on c.entity_key = e.entity_key and c.label = l.label
),
spread as (
    select a.label, sum((a.n - b.n) * (a.n - b.n)) as s
    from wide a left join wide b on a.label = b.label and a.entity_key < b.entity_key
    group by a.label
),
used as (select label, count(*) as n_entities from counts group by label)
select label, n_entities, coalesce(s, 0)::double as squared_spread,
       s / nullif((select sum(s) from spread), 0) as share
from spread join used using (label)
