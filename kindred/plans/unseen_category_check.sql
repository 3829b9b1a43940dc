-- Rows from February on whose label no January row had.
with kept as (
    select obs_id, entity_key, coalesce(nullif(category, ''), 'NA') as label, observed_at
    from observations
    where entity_key is not null and observed_at is not null
),
known as (
    select distinct label from kept where observed_at < timestamptz '2026-02-01 00:00:00+00'
)
select obs_id, entity_key, label, observed_at
from kept
where observed_at >= timestamptz '2026-02-01 00:00:00+00'
  and label not in (select label from known)
