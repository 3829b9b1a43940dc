with held as (
    select distinct o.entity_key, p.segment, coalesce(nullif(o.category, ''), 'NA') as label
    from observations o join entity_profiles p on o.entity_key = p.entity_key
),
sizes as (select segment, count(distinct entity_key) as size from held group by segment),
shares as (
    select s.segment, l.label,
           count(*) filter (where h.segment = s.segment) as n_entities,
           count(*) filter (where h.segment = s.segment) / any_value(s.size) as share,
           count(*) filter (where h.segment <> s.segment)
               / nullif((select sum(size) from sizes) - any_value(s.size), 0) as share_elsewhere
    from sizes s cross join (select distinct label from held) l join held h on h.label = l.label
    group by s.segment, l.label
),
ranked as (
    select *, row_number() over (partition by segment order by round(share - share_elsewhere, 9) desc, label) as rank
    from shares where round(share - share_elsewhere, 9) > 0
)
select segment, rank, label, n_entities, share, share_elsewhere from ranked where rank <= 10
