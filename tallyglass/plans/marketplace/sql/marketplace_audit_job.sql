SELECT 'off_scale_scores' AS check_name, count(*) AS findings
FROM order_reviews WHERE review_score NOT BETWEEN 1 AND 5
UNION ALL
SELECT 'empty_canceled', count(*) FROM ${audit_empty_orders} WHERE order_status = 'Отменено'
UNION ALL
SELECT 'empty_delivered', count(*) FROM ${audit_empty_orders} WHERE order_status = 'Доставлено'
UNION ALL SELECT 'multiple_reviews', count(*) FROM ${audit_multiple_reviews}
UNION ALL SELECT 'unreviewed', count(*) FROM ${audit_unreviewed_orders}
UNION ALL SELECT 'extreme_cost', count(*) FROM ${audit_order_costs} WHERE cost > 100000
UNION ALL SELECT 'many_payments', count(*) FROM ${audit_payment_sequences} WHERE many_payments
UNION ALL SELECT 'late_start', count(*) FROM ${audit_payment_sequences} WHERE late_start
UNION ALL SELECT 'unpaid', count(*) FROM ${audit_unpaid_orders}
