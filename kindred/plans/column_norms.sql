-- Norm and non-zero count of every column over valid rows.
with valid as (
    select row_number() over () as rid, * from matrix_rows
    where features is not null and len(features) = 48
      and len(list_filter(features, lambda x: x is null)) = 0
      and len(list_filter(features, lambda x: isnan(x) or isinf(x))) = 0
),
cells as (select rid, unnest(range(48))::int as col, unnest(features)::double as v from valid),
cols as (select unnest(range(48))::int as col)
select cols.col as j, coalesce(sqrt(sum(v * v)), 0.0) as norm, count(v) filter (where v <> 0)::bigint as nonzero_rows
from cols left join cells using (col) group by cols.col
