-- Exact column cosines of the valid rows.
with valid as (
    select row_number() over () as rid, * from matrix_rows
    where features is not null and len(features) = 48
      and len(list_filter(features, lambda x: x is null)) = 0
      and len(list_filter(features, lambda x: isnan(x) or isinf(x))) = 0
),
cells as (select rid, unnest(range(48))::int as col, unnest(features)::double as v from valid),
nz as (select * from cells where v <> 0),
norms as (select col, sqrt(sum(v * v)) as norm from nz group by col),
dots as (
    select a.col as i, b.col as j, sum(a.v * b.v) as dot
    from nz a join nz b on a.rid = b.rid and a.col < b.col
    group by all
),
entries as (
    select i, j, dot / (ni.norm * nj.norm) as cosine
    from dots join norms ni on ni.col = i join norms nj on nj.col = j
)
select i, j, cosine from entries
