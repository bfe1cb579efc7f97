SELECT unnest([
    'year_of_release', 'na_sales', 'eu_sales', 'jp_sales', 'other_sales',
    'critic_score', 'user_score'
]) AS column_name
