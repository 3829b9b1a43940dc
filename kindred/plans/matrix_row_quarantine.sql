-- Rows that cannot enter the similarity, first reason wins.
with judged as (
    select row_id, len(features)::int as n_elements,
           case when features is null then 'null_vector'
                when len(features) <> 48 then 'wrong_width'
                when len(list_filter(features, lambda x: x is null)) > 0 then 'null_element'
                when len(list_filter(features, lambda x: isnan(x) or isinf(x))) > 0 then 'non_finite'
           end as reason
    from matrix_rows
)
select row_id, n_elements, reason from judged where reason is not null
