-- Each kept row with its label index.
with kept as (
    select obs_id, entity_key, coalesce(nullif(category, ''), 'NA') as label, source, observed_at
    from observations
    where entity_key is not null
),
vocab as (
    select label, (row_number() over (order by count(*) desc, label) - 1)::int as k, count(*) as frequency
    from kept group by label
)
select kept.obs_id, kept.entity_key, kept.label, vocab.k as category_index
from kept join vocab using (label)
