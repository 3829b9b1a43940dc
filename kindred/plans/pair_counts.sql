-- Distinct entities and their pairs.
with e as (select count(distinct entity_key) as n from observations)
select n::bigint as n_entities, (n * n)::bigint as n_ordered_pairs, (n * (n - 1) // 2)::bigint as n_pairs from e
