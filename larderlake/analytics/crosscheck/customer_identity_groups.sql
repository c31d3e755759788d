WITH RECURSIVE accounts AS (SELECT * FROM {{customer_summary}} WHERE customer_id IS NOT NULL),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM accounts AS a JOIN accounts AS b ON a.email = b.email AND a.email <> sha256('')
    UNION
    SELECT a.customer_id, b.customer_id
    FROM accounts AS a JOIN accounts AS b ON a.phone = b.phone AND a.phone <> sha256('')
),
reach AS (
    SELECT customer_id, customer_id AS reached FROM accounts
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = reached
)
SELECT reach.customer_id, min(reached) AS group_id, count(*) AS group_size,
       sum(total_spend)::DECIMAL(21, 2) AS group_spend
FROM reach JOIN accounts ON accounts.customer_id = reached
GROUP BY 1
