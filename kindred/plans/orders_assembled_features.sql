-- Priority one-hot then status one-hot per order.
with lab as (
    select o_orderkey,
           coalesce(nullif(o_orderpriority, ''), 'NA') as o_orderpriority,
           coalesce(nullif(o_orderstatus, ''), 'NA') as o_orderstatus
    from orders
),
v_o_orderpriority as (select o_orderpriority as label, (row_number() over (order by count(*) desc, o_orderpriority) - 1)::int as k
          from lab group by o_orderpriority),
v_o_orderstatus as (select o_orderstatus as label, (row_number() over (order by count(*) desc, o_orderstatus) - 1)::int as k
          from lab group by o_orderstatus),
widths as (select (select count(*) from v_o_orderpriority)::int as w_o_orderpriority, (select count(*) from v_o_orderstatus)::int as w_o_orderstatus)
select lab.o_orderkey, list_concat(list_transform(range(w_o_orderpriority), lambda x: case when x = v_o_orderpriority.k then 1.0 else 0.0 end),
           list_transform(range(w_o_orderstatus), lambda x: case when x = v_o_orderstatus.k then 1.0 else 0.0 end))::double[] as features
from lab
join v_o_orderpriority on v_o_orderpriority.label = lab.o_orderpriority
join v_o_orderstatus on v_o_orderstatus.label = lab.o_orderstatus
cross join widths
