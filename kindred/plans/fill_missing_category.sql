-- Every row; NULL or '' becomes 'NA'.
select obs_id, category, coalesce(nullif(category, ''), 'NA') as category_filled from observations
