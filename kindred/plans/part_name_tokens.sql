-- Part names split on single spaces, empty pieces kept.
select p_partkey, (i - 1)::int as pos, string_split(p_name, ' ')[i] as token
from (select p_partkey, p_name, unnest(range(1, len(string_split(p_name, ' ')) + 1)) as i
      from part where p_name is not null)
