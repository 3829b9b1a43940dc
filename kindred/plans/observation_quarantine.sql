-- Rows that cannot be encoded, with the first reason that applies.
select obs_id, entity_key, category,
       case when entity_key is null then 'null_entity' else 'missing_category' end as reason
from observations
where entity_key is null or category is null or category = ''
