"""Reference SQL (DuckDB dialect) stating what the retail jobs return."""

SALES_SQL = """
WITH customers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT customer_id, first_name, last_name, email, city, registration_date,
           row_number() OVER (PARTITION BY customer_id) AS rn
    FROM retail_customers) WHERE rn = 1),
sales AS (
  SELECT t.transaction_id, t.customer_id, t.product_id, t.store_id, t.quantity, t.transaction_date,
         c.first_name, c.last_name, c.email, c.city, c.registration_date,
         p.product_name, p.category, CAST(p.price AS DOUBLE) AS price, s.store_name, s.location,
         t.quantity * CAST(p.price AS DOUBLE) AS total_amount
  FROM retail_transactions t
  JOIN customers c ON t.customer_id = c.customer_id
  JOIN retail_products p ON t.product_id = p.product_id
  JOIN retail_stores s ON t.store_id = s.store_id)
"""

CONFORM_SCHEMA_SQL = """
SELECT product_id, product_name, category, CAST(price AS DOUBLE) AS price FROM retail_products"""

LINE_TOTAL_SQL = """
SELECT t.transaction_id, t.quantity, CAST(p.price AS DOUBLE) AS price, t.quantity * CAST(p.price AS DOUBLE) AS total_amount
FROM retail_transactions t JOIN retail_products p ON t.product_id = p.product_id"""

STAR_JOIN_KEYS_SQL = SALES_SQL + """
SELECT transaction_id, customer_id, product_id, store_id, quantity, transaction_date, product_name, category, price,
       store_name, location, total_amount FROM sales"""

DAILY_SALES_SQL = SALES_SQL + """
SELECT transaction_date, product_id, product_name, category, store_id, store_name, location,
       CAST(sum(quantity) AS BIGINT) AS total_quantity_sold, sum(total_amount) AS total_sales_amount,
       count(DISTINCT transaction_id) AS number_of_transactions, avg(total_amount) AS average_transaction_value
FROM sales GROUP BY ALL"""

KPIS_SQL = SALES_SQL + """
SELECT sum(total_amount) AS total_sales, count(DISTINCT transaction_id) AS transactions,
       CAST(sum(quantity) AS BIGINT) AS quantity,
       CASE WHEN count(DISTINCT transaction_id) > 0 THEN sum(total_amount) / count(DISTINCT transaction_id) END
         AS average_transaction_value
FROM sales"""

SALES_TREND_SQL = SALES_SQL + """
, periods AS (
  SELECT 'day' AS grain, transaction_date AS period_start, * FROM sales
  UNION ALL SELECT 'week', CAST(date_trunc('week', transaction_date) AS DATE), * FROM sales
  UNION ALL SELECT 'month', CAST(date_trunc('month', transaction_date) AS DATE), * FROM sales)
SELECT grain, period_start, sum(total_amount) AS total_sales, count(DISTINCT transaction_id) AS transactions,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM periods WHERE period_start IS NOT NULL GROUP BY grain, period_start"""

STORE_SALES_SQL = SALES_SQL + """
SELECT 'store' AS level, location, store_id, max(store_name) AS store_name, sum(total_amount) AS total_sales,
       count(DISTINCT transaction_id) AS transactions FROM sales GROUP BY location, store_id
UNION ALL
SELECT 'location', location, NULL, NULL, sum(total_amount), count(DISTINCT transaction_id) FROM sales GROUP BY location
UNION ALL
SELECT 'total', NULL, NULL, NULL, sum(total_amount), count(DISTINCT transaction_id) FROM sales"""

CATEGORY_SHARE_SQL = SALES_SQL + """
SELECT category, sum(total_amount) AS total_sales, sum(total_amount) / sum(sum(total_amount)) OVER () AS share,
       count(DISTINCT transaction_id) AS transactions
FROM sales GROUP BY category"""

BEST_SELLERS_SQL = SALES_SQL + """
, per_product AS (
  SELECT product_id, any_value(product_name) AS product_name, any_value(category) AS category,
         CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(total_amount) AS total_sales
  FROM sales GROUP BY product_id)
SELECT 'overall' AS scope, NULL AS category, rank, product_id, product_name, total_quantity, total_sales FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY total_quantity DESC NULLS LAST, product_id) AS INTEGER) AS rank
  FROM per_product) WHERE rank <= 10
UNION ALL
SELECT 'category', category, rank, product_id, product_name, total_quantity, total_sales FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY total_quantity DESC NULLS LAST, product_id)
                 AS INTEGER) AS rank
  FROM per_product) WHERE rank <= 10"""

UNIQUE_KEY_SQL = """
SELECT 'retail_products.product_id' AS "check", count(*) - count(DISTINCT product_id) AS violations,
       count(*) - count(DISTINCT product_id) = 0 AS passed FROM retail_products
UNION ALL SELECT 'retail_stores.store_id', count(*) - count(DISTINCT store_id),
       count(*) - count(DISTINCT store_id) = 0 FROM retail_stores
UNION ALL SELECT 'retail_transactions.transaction_id', count(*) - count(DISTINCT transaction_id),
       count(*) - count(DISTINCT transaction_id) = 0 FROM retail_transactions
UNION ALL SELECT 'retail_customers.customer_id', count(*) - count(DISTINCT customer_id),
       count(*) - count(DISTINCT customer_id) = 0 FROM retail_customers"""

FOREIGN_KEY_SQL = """
WITH v AS (
  SELECT 'retail_transactions.product_id' AS "check", count(*) AS violations FROM retail_transactions t
  WHERE t.product_id IS NOT NULL AND t.product_id NOT IN (SELECT product_id FROM retail_products WHERE product_id IS NOT NULL)
  UNION ALL
  SELECT 'retail_transactions.store_id', count(*) FROM retail_transactions t
  WHERE t.store_id IS NOT NULL AND t.store_id NOT IN (SELECT store_id FROM retail_stores WHERE store_id IS NOT NULL))
SELECT "check", violations, violations = 0 AS passed FROM v"""

CUSTOMER_SEGMENTS_SQL = """
WITH bought AS (
  SELECT t.customer_id, max(t.transaction_date) AS last_purchase, count(*) AS transactions,
         sum(coalesce(CAST(t.quantity AS DECIMAL(10,0)) * p.price, 0)) AS total_sales
  FROM retail_transactions t JOIN retail_products p ON t.product_id = p.product_id
  WHERE t.store_id IN (SELECT store_id FROM retail_stores) AND t.customer_id IN (SELECT customer_id FROM retail_customers)
  GROUP BY t.customer_id),
graded AS (
  SELECT *, 1 + (5 * (rank() OVER (ORDER BY last_purchase NULLS FIRST) - 1)) // count(*) OVER () AS recency,
         1 + (5 * (rank() OVER (ORDER BY transactions) - 1)) // count(*) OVER () AS frequency,
         1 + (5 * (rank() OVER (ORDER BY total_sales) - 1)) // count(*) OVER () AS monetary
  FROM bought)
SELECT customer_id, last_purchase, transactions, CAST(total_sales AS DOUBLE) AS total_sales, CAST(recency AS INTEGER) AS recency_score,
       CAST(frequency AS INTEGER) AS frequency_score, CAST(monetary AS INTEGER) AS monetary_score, concat(recency, frequency, monetary) AS segment
FROM graded"""

CUSTOMER_QUALITY_SQL = """
SELECT customer_id, first_name, last_name, lower(trim(email, ' ')) AS email, regexp_replace(replace(phone, ' ', ''), '^\\+91', '') AS phone, city,
       CASE WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN strftime(try_strptime(registration_date, '%Y-%m-%d'), '%Y-%m-%d')
            WHEN regexp_full_match(registration_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN strftime(try_strptime(registration_date, '%d-%m-%Y'), '%Y-%m-%d')
       END AS registration_date
FROM retail_customers"""

CUSTOMER_JSON_SQL = "SELECT * FROM retail_customers"
