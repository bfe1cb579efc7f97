SELECT 'customer_feature_mart' AS output, count(*) AS row_count, count(DISTINCT user_id) AS users
FROM ${customer_feature_mart}
UNION ALL
SELECT 'order_count_segments', count(*), coalesce(sum(users_in_segment), 0)::BIGINT
FROM ${order_count_segments}
UNION ALL
SELECT 'top_customers', count(*), count(DISTINCT user_id) FROM ${top_customers}
UNION ALL
SELECT 'region_summary', count(*), coalesce(sum(users_count), 0)::BIGINT FROM ${region_summary}
UNION ALL
SELECT 'first_order_cohorts', count(*), coalesce(sum(users_count), 0)::BIGINT
FROM ${first_order_cohorts}
