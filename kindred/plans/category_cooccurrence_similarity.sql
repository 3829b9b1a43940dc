-- Cosine between label columns of the entity-by-label count matrix.
with kept as (
    select entity_key, coalesce(nullif(category, ''), 'NA') as label
    from observations where entity_key is not null
),
vocab as (
    select label, (row_number() over (order by count(*) desc, label) - 1)::int as k from kept group by label
),
counts as (
    select c.entity_key, v.k, v.label, count(*)::double as n
    from kept c join vocab v on v.label = c.label group by all
),
norms as (select k, sqrt(sum(n * n)) as norm from counts group by k),
dots as (
    select a.k as i, b.k as j, any_value(a.label) as label_i, any_value(b.label) as label_j,
           sum(a.n * b.n) as dot
    from counts a join counts b on a.entity_key = b.entity_key and a.k < b.k
    group by a.k, b.k
)
select i, j, label_i, label_j, dot / (ni.norm * nj.norm) as cosine
from dots join norms ni on ni.k = i join norms nj on nj.k = j
