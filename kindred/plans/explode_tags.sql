-- One row per non-NULL tag element with its zero-based position.
select record_id, (i - 1)::int as pos, entity_key, tags[i] as tag
from (select record_id, entity_key, tags, unnest(range(1, len(tags) + 1)) as i
      from entity_tags where tags is not null)
where tags[i] is not null
