-- Concatenated one-hots of segment, channel, region_code and tier per profile row.
with lab as (
    select entity_key,
           coalesce(nullif(segment, ''), 'NA') as segment,
           coalesce(nullif(channel, ''), 'NA') as channel,
           coalesce(nullif(region_code, ''), 'NA') as region_code,
           coalesce(nullif(tier, ''), 'NA') as tier
    from entity_profiles
),
v_segment as (select segment as label, (row_number() over (order by count(*) desc, segment) - 1)::int as k
          from lab group by segment),
v_channel as (select channel as label, (row_number() over (order by count(*) desc, channel) - 1)::int as k
          from lab group by channel),
v_region_code as (select region_code as label, (row_number() over (order by count(*) desc, region_code) - 1)::int as k
          from lab group by region_code),
v_tier as (select tier as label, (row_number() over (order by count(*) desc, tier) - 1)::int as k
          from lab group by tier),
widths as (select (select count(*) from v_segment)::int as w_segment, (select count(*) from v_channel)::int as w_channel, (select count(*) from v_region_code)::int as w_region_code, (select count(*) from v_tier)::int as w_tier)
select lab.entity_key, list_concat(list_concat(list_concat(list_transform(range(w_segment), lambda x: case when x = v_segment.k then 1.0 else 0.0 end),
           list_transform(range(w_channel), lambda x: case when x = v_channel.k then 1.0 else 0.0 end)),
           list_transform(range(w_region_code), lambda x: case when x = v_region_code.k then 1.0 else 0.0 end)),
           list_transform(range(w_tier), lambda x: case when x = v_tier.k then 1.0 else 0.0 end))::double[] as features
from lab
join v_segment on v_segment.label = lab.segment
join v_channel on v_channel.label = lab.channel
join v_region_code on v_region_code.label = lab.region_code
join v_tier on v_tier.label = lab.tier
cross join widths
