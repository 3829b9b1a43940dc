-- Columns joined by chains of cosines of at least 0.5, each with the lowest column that it reaches.
with recursive cells as (
    select row_id as row, col_id as col, sum(value) as v from matrix_cells
    where col_id is not null and isfinite(value)
    group by all having sum(value) <> 0
),
norms as (select col, sqrt(sum(v * v)) as norm from cells group by col),
dots as (
    select a.col as i, b.col as j, sum(a.v * b.v) as dot
    from cells a join cells b on a.row = b.row and a.col < b.col
    group by all
),
entries as (
    select i, j, dot / (ni.norm * nj.norm) as cosine
    from dots join norms ni on ni.col = i join norms nj on nj.col = j
),
links as (select i, j from entries where round(cosine, 9) >= 0.5 union all select j, i from entries where round(cosine, 9) >= 0.5),
reached as (
    select distinct col as start, col from cells
    union
    select start, j from reached join links on i = reached.col
),
groups as (select start as col_id, min(col) as group_id from reached group by start)
select col_id, group_id, count(*) over (partition by group_id) as group_size from groups
