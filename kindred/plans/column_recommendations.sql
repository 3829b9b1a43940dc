-- The five columns that each row lacks with the highest score: its cells times their cosine with the column.
with cells as (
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
directed as (select i, j, cosine from entries union all select j, i, cosine from entries),
scores as (
    select row, j, round(sum(v * cosine), 9) as score
    from cells join directed on i = col group by all
),
ranked as (
    select s.row, s.j, score, row_number() over (partition by s.row order by score desc, s.j) as rank
    from scores s anti join cells c on c.row = s.row and c.col = s.j
    where score > 0
)
select row as row_id, rank::int as rank, j as col_id, score from ranked where rank <= 5
