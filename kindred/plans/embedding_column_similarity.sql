-- Cosines between embedding dimensions, the maximum flagged.
with valid as (
    select row_number() over () as rid, * from embeddings
    where embedding is not null and len(embedding) = 64
      and len(list_filter(embedding, lambda x: x is null)) = 0
      and len(list_filter(embedding, lambda x: isnan(x) or isinf(x))) = 0
),
cells as (select rid, unnest(range(64))::int as col, unnest(embedding)::double as v from valid),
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
),
best as (select i, j from entries order by cosine desc, i, j limit 1)
select e.i, e.j, e.cosine, (e.i = b.i and e.j = b.j) as is_max, (select avg(cosine) from entries) as mean_cosine
from entries e cross join best b
