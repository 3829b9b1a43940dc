-- Tags by descending number of occurrences, ties by tag.
with tag_rows as (
    select entity_key, tags[i] as tag
    from (select entity_key, tags, unnest(range(1, len(tags) + 1)) as i from entity_tags where tags is not null)
    where tags[i] is not null
),
counts as (
    select entity_key, 'tag' as attr, tag as label, count(*)::double as n from tag_rows group by all
)
select label as category,
       (row_number() over (order by sum(n) desc, label) - 1)::int as category_index,
       sum(n)::bigint as frequency
from counts group by label
