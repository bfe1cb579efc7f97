WITH chosen_orders AS ${closed_orders}
SELECT * FROM ${mart_of_chosen_orders}
