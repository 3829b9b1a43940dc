-- Tag elements, plus one NULL row per record without any non-NULL tag.
select record_id, (i - 1)::int as pos, entity_key, tags[i] as tag
from (select record_id, entity_key, tags, unnest(range(1, len(tags) + 1)) as i
      from entity_tags where tags is not null)
where tags[i] is not null
union all
select record_id, null::int as pos, entity_key, null::varchar as tag
from entity_tags
where tags is null or len(list_filter(tags, lambda x: x is not null)) = 0
