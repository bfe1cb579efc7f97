"""Declared schemas and CSV headers for the source tables."""

SCHEMAS = {
    "shop_users": "buyer_id bigint, user_id bigint, region string",
    "shop_orders": (
        "order_id string, buyer_id bigint, order_status string, order_purchase_ts timestamp_ntz"
    ),
    "order_items": (
        "order_id string, order_item_id int, price decimal(12,2), delivery_cost decimal(12,2)"
    ),
    "order_payments": (
        "order_id string, payment_sequential int, payment_type string, payment_installments int"
    ),
    "order_reviews": "order_id string, review_score int",
    "new_games": (
        "row_id bigint, name string, platform string, year_of_release string, genre string, "
        "na_sales string, eu_sales string, jp_sales string, other_sales string, "
        "critic_score string, user_score string, rating string"
    ),
    "rest_info": (
        "row_id bigint, id string, name string, category string, address string, "
        "district string, hours string, rating double, chain int, seats int"
    ),
    "rest_price": (
        "row_id bigint, id string, price string, avg_bill string, middle_avg_bill int, "
        "middle_coffee_cup int"
    ),
    "bank_information": (
        "userid bigint, score bigint, objects bigint, balance double, products bigint, "
        "credit_card bigint, loyalty bigint, estimated_salary double, churn bigint"
    ),
    "clients_information": (
        "userid bigint, last_name string, first_name string, city string, gender string, "
        "age bigint"
    ),
    "grade_book": "row_id bigint, name string, grades array<int>",
    "typed_entries": "row_id bigint, session_id bigint, entry string",
}

# Header rows for tables whose CSV headers differ from their column names.
CSV_HEADERS = {
    "new_games": (
        "row_id,Name,Platform,Year of Release,Genre,NA sales,EU sales,JP sales,Other sales,"
        "Critic Score,User Score,Rating"
    ),
    "bank_information": (
        "userid,score,Objects,Balance,Products,CreditCard,Loyalty,estimated_salary,Churn"
    ),
    "clients_information": "userid,LastName,FirstName,City,Gender,Age",
}
