-- Rows per (entity, label).
with kept as (
    select obs_id, entity_key, coalesce(nullif(category, ''), 'NA') as label, source, observed_at
    from observations
    where entity_key is not null
)
select entity_key, label, count(*) as n from kept group by entity_key, label
