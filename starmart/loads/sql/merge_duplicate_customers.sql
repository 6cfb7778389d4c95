-- uses: duplicate_customer_groups, clean_customer_versions, load_dim_customer, loaded_sales
WITH saved AS (
    SELECT customer_key, updated_on, cst_id FROM clean_customer_versions
    QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY updated_on DESC NULLS LAST, cst_id DESC) = 1
),
sold AS (
    SELECT customer_key, count(*) AS lines, sum(sales_amount) AS amount FROM loaded_sales GROUP BY customer_key
),
members AS (
    SELECT
        customer_key, coalesce(lines, 0) AS lines, coalesce(amount, 0) AS amount,
        first(customer_key) OVER (PARTITION BY group_key ORDER BY updated_on DESC NULLS LAST, cst_id DESC) AS survivor_key
    FROM duplicate_customer_groups
    SEMI JOIN load_dim_customer USING (customer_key)
    JOIN saved USING (customer_key)
    LEFT JOIN sold USING (customer_key)
    QUALIFY count(*) OVER (PARTITION BY group_key) > 1
)
SELECT
    customer_key, survivor_key, if(customer_key = survivor_key, 'survived', 'merged') AS action,
    lines AS lines_before,
    if(customer_key = survivor_key, sum(lines) OVER person, 0)::BIGINT AS lines_after,
    amount::DECIMAL(38, 2) AS amount_before,
    if(customer_key = survivor_key, sum(amount) OVER person, 0)::DECIMAL(38, 2) AS amount_after
FROM members
WINDOW person AS (PARTITION BY survivor_key)
