-- Order priorities by descending order count, ties by value.
select o_orderpriority as category,
       (row_number() over (order by count(*) desc, o_orderpriority) - 1)::int as category_index,
       count(*) as frequency
from orders
where o_orderpriority is not null
group by o_orderpriority
