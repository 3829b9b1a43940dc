-- One sparse vector per row.
with cells as (
    select row_id, col_id, sum(value) as v from matrix_cells
    where col_id is not null and value is not null
    group by all having sum(value) <> 0
)
select row_id, map(list(col_id order by col_id), list(v order by col_id)) as features from cells group by row_id
