-- Cosine between tags over the entity-by-tag count matrix.
with tag_rows as (
    select entity_key, tags[i] as tag
    from (select entity_key, tags, unnest(range(1, len(tags) + 1)) as i from entity_tags where tags is not null)
    where tags[i] is not null
),
counts as (
    select entity_key, 'tag' as attr, tag as label, count(*)::double as n from tag_rows group by all
),
norms as (select label, sqrt(sum(n * n)) as norm from counts group by label),
dots as (
    select a.label as tag_a, b.label as tag_b, sum(a.n * b.n) as dot
    from counts a join counts b on a.entity_key = b.entity_key and a.label < b.label
    group by all
)
select tag_a, tag_b, dot / (na.norm * nb.norm) as cosine
from dots join norms na on na.label = tag_a join norms nb on nb.label = tag_b
