-- Per label after NFC, lower case and trimming: distinct raw labels, rows, rows relabelled.
with kept as (
    select coalesce(nullif(category, ''), 'NA') as label
    from observations where entity_key is not null
),
per_label as (select label, count(*) as n from kept group by label),
cleaned as (
    select label, n,
           case when label = 'NA' then 'NA'
                else coalesce(nullif(trim(lower(nfc_normalize(label))), ''), 'NA') end as clean_label
    from per_label
)
select clean_label,
       count(*)::bigint as n_variants,
       sum(n)::bigint as n_rows,
       sum(case when label <> clean_label then n else 0 end)::bigint as n_rows_changed
from cleaned group by clean_label
