-- Largest valid row index + 1 and the width.
with valid as (
    select row_number() over () as rid, * from matrix_rows
    where features is not null and len(features) = 48
      and len(list_filter(features, lambda x: x is null)) = 0
      and len(list_filter(features, lambda x: isnan(x) or isinf(x))) = 0
)
select coalesce(max(row_id) + 1, 0)::bigint as n_rows, 48::int as n_cols from valid
