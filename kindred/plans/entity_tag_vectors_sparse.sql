-- Per entity, tag index to count, with the vocabulary width.
with tag_rows as (
    select entity_key, tags[i] as tag
    from (select entity_key, tags, unnest(range(1, len(tags) + 1)) as i from entity_tags where tags is not null)
    where tags[i] is not null
),
counts as (
    select entity_key, 'tag' as attr, tag as label, count(*)::double as n from tag_rows group by all
),
vocab as (
    select label, (row_number() over (order by sum(n) desc, label) - 1)::int as k from counts group by label
)
select c.entity_key,
       map_from_entries(list(struct_pack(k := v.k, v := c.n) order by v.k)) as features,
       (select count(*) from vocab)::int as width
from counts c join vocab v on v.label = c.label
group by c.entity_key
