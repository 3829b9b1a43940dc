-- Raw category values, most frequent first, ties by value.
select category,
       (row_number() over (order by count(*) desc, category) - 1)::int as category_index,
       count(*) as frequency
from observations
where category is not null
group by category
