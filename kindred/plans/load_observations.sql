-- Rows with an entity key, values as they are.
select obs_id, entity_key, category from observations where entity_key is not null
