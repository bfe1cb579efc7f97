SELECT order_id FROM ${unpaid_deliveries}
