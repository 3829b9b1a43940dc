-- Bounds and stored cells.
with kept as (select * from matrix_cells where col_id is not null and value is not null),
cells as (select row_id, col_id from kept group by all having sum(value) <> 0)
select coalesce(max(row_id) + 1, 0)::bigint as n_rows, coalesce(max(col_id) + 1, 0)::int as n_cols,
       (select count(*) from cells)::bigint as n_cells
from kept
