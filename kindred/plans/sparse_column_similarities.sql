-- Exact column cosines of the summed non-zero cells.
with cells as (
    select row_id as row, col_id as col, sum(value) as v from matrix_cells
    where col_id is not null and value is not null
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
)
select i, j, cosine from entries
