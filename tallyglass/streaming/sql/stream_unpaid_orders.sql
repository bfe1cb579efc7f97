SELECT * FROM ${unpaid_deliveries}
