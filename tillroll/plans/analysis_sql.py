"""Reference SQL (DuckDB dialect) of the analyses that follow customers, products and loads over time.

Like :mod:`tillroll.plans.reference_sql`: complete queries over views named like the tables,
written from each job's definition and used as its test oracle.
"""

from __future__ import annotations

from tillroll.plans.reference_sql import FLAGGED_LINES

SALES_TREND = """
WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(sale_date)), date_trunc('month', max(sale_date)), INTERVAL 1 MONTH)) AS m
  FROM wh_sales),
sold AS (
  SELECT m, count(DISTINCT order_id) AS total_orders, coalesce(sum(total_sale_amount), 0) AS total_revenue,
         count(DISTINCT customer_id) AS active_customers
  FROM months LEFT JOIN wh_sales ON date_trunc('month', sale_date) = m GROUP BY m),
firsts AS (SELECT date_trunc('month', min(sale_date)) AS m FROM wh_sales GROUP BY customer_id)
SELECT strftime(a.m, '%Y-%m') AS sale_month, a.total_orders, a.total_revenue, a.active_customers,
       (SELECT count(*) FROM firsts f WHERE f.m = a.m) AS new_customers,
       round(100 * (a.total_revenue - b.total_revenue)::DOUBLE / nullif(b.total_revenue, 0)::DOUBLE, 2) AS month_change_percentage,
       round(100 * (a.total_revenue - y.total_revenue)::DOUBLE / nullif(y.total_revenue, 0)::DOUBLE, 2) AS year_change_percentage,
       (SELECT sum(s.total_revenue) FROM sold s WHERE year(s.m) = year(a.m) AND s.m <= a.m) AS revenue_year_to_date
FROM sold a LEFT JOIN sold b ON b.m = a.m - INTERVAL 1 MONTH LEFT JOIN sold y ON y.m = a.m - INTERVAL 1 YEAR
ORDER BY sale_month"""

CUSTOMER_SEGMENTS = """
WITH c AS (
  SELECT customer_id, date_diff('day', max(sale_date), (SELECT max(sale_date) FROM wh_sales)) AS recency_days,
         count(DISTINCT order_id) AS total_orders, sum(total_sale_amount) AS total_revenue
  FROM wh_sales GROUP BY customer_id)
SELECT *,
  1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
  1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER () AS frequency_score,
  1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // count(*) OVER () AS monetary_score
FROM c"""

CUSTOMER_LOCATION_HISTORY = f"""
WITH {FLAGGED_LINES},
seen AS (
  SELECT customer_id, country, region, created_at AS valid_from, NULL AS landed_at, NULL AS source_file FROM wh_customers
  UNION ALL
  SELECT CAST(cust AS VARCHAR), c_Country, c_Region, landed_at, landed_at, source_file FROM (
    SELECT *, row_number() OVER (PARTITION BY cust, landed_at, source_file ORDER BY line_no, c_Country, c_Region) AS rn FROM valid)
  WHERE rn = 1),
compared AS (
  SELECT *, lag(country) OVER w AS old_country, lag(region) OVER w AS old_region, row_number() OVER w AS seq FROM seen
  WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at NULLS FIRST, source_file NULLS FIRST))
SELECT customer_id, row_number() OVER w AS period_no, country, region, valid_from, lead(valid_from) OVER w AS valid_to
FROM compared WHERE seq = 1 OR country IS DISTINCT FROM old_country OR region IS DISTINCT FROM old_region
WINDOW w AS (PARTITION BY customer_id ORDER BY seq)"""

PRODUCT_AFFINITY = """
WITH i AS (SELECT DISTINCT order_id, product_id FROM wh_sales),
n AS (SELECT product_id, count(*)::DOUBLE AS n FROM i GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_orders,
       count(*) / any_value(na.n) AS confidence_a_to_b, count(*) / any_value(nb.n) AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT order_id) FROM i) / (any_value(na.n) * any_value(nb.n)) AS lift
FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id
GROUP BY a.product_id, b.product_id HAVING count(*) >= 2"""

LOAD_RECONCILIATION = f"""
WITH {FLAGGED_LINES},
parts AS (
  SELECT sale_date, total_sale_amount AS stored, 0 AS kept, 0 AS inserted, 0 AS corrected, 0 AS merged, 0 AS feed, 0 AS single FROM wh_sales
  UNION ALL SELECT sale_date, 0, total_sale_amount, 0, 0, 0, 0, 0 FROM stored_sales
  UNION ALL SELECT sale_date, 0, 0, total_sale_amount, 0, 0, 0, 0 FROM merged_sales WHERE sale_id NOT IN (SELECT sale_id FROM wh_sales)
  UNION ALL SELECT m.sale_date, 0, 0, 0, m.total_sale_amount - s.total_sale_amount, 0, 0, 0 FROM merged_sales m JOIN stored_sales s USING (sale_id)
  UNION ALL SELECT sale_date, 0, 0, 0, 0, total_sale_amount, 0, 0 FROM merged_sales
  UNION ALL SELECT sale_date, 0, 0, 0, 0, 0, total_sale_amount, 0 FROM facts
  UNION ALL SELECT sale_date, 0, 0, 0, 0, 0, 0, total_sale_amount FROM batch_facts)
SELECT strftime(sale_date, '%Y-%m') AS sale_month, sum(stored) AS stored_amount, sum(stored) - sum(kept) AS repeated_amount,
       sum(inserted) AS inserted_amount, sum(corrected) AS corrected_amount, sum(merged) AS merged_amount,
       sum(feed) AS feed_amount, sum(feed) - sum(single) AS superseded_amount
FROM parts GROUP BY ALL ORDER BY sale_month"""

RULE_CHANGE_IMPACT = """
WITH carriers AS (
  SELECT shipping_id, shipping_carrier AS old_value,
    CASE regexp_extract(shipping_id, '^[^_]*_[^_]*_(.*)$', 1) WHEN 'INDIA' THEN 'Blue Dart' WHEN 'USA' THEN 'FedEx' WHEN 'UK' THEN 'DHL' ELSE 'UPS' END AS new_value
  FROM wh_shipping),
providers AS (
  SELECT payment_id, card_provider AS old_value,
    CASE upper(payment_method) WHEN 'CARD' THEN 'Visa' WHEN 'UPI' THEN 'PhonePe' ELSE 'Cash_On_Delivery' END AS new_value
  FROM wh_payments)
SELECT 'carrier' AS rule_set, old_value, new_value, count(*) AS sales, sum(total_sale_amount) AS revenue
FROM wh_sales JOIN carriers USING (shipping_id) GROUP BY ALL
UNION ALL
SELECT 'provider', old_value, new_value, count(*), sum(total_sale_amount)
FROM wh_sales JOIN providers USING (payment_id) GROUP BY ALL"""

WAREHOUSE_REPAIR = """
SELECT DISTINCT ON (sale_id) * FROM wh_sales
WHERE NOT (COLUMNS(*) IS NULL) AND quantity_ordered > 0 AND unit_price > 0 AND total_sale_amount > 0
  AND discount_amount >= 0 AND total_tax >= 0 AND shipping_delay_days >= 0
  AND sale_date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
  AND customer_id IN (SELECT customer_id FROM wh_customers) AND product_id IN (SELECT product_id FROM wh_products)
  AND shipping_id IN (SELECT shipping_id FROM wh_shipping) AND payment_id IN (SELECT payment_id FROM wh_payments)
ORDER BY ALL"""

RETURN_RATES = f"""
WITH {FLAGGED_LINES},
lines AS (
  SELECT coalesce(CAST(inv AS VARCHAR), trim(InvoiceNo)) AS inv, coalesce(CAST(stock AS VARCHAR), trim(StockCode)) AS stock, sale_date,
         CASE WHEN ReturnFlag = 1 THEN coalesce(abs(r), 0) END AS amount
  FROM flagged),
sales AS (
  SELECT inv, stock, sale_date, CAST(max(amount) AS DECIMAL(18,2)) AS amount FROM lines
  WHERE inv IS NOT NULL AND stock IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL)
SELECT stock AS product_id, count(*) AS total_sales, count(amount) AS returned_sales,
       round(100.0 * count(amount) / count(*), 2) AS return_percentage, coalesce(sum(amount), 0) AS returned_amount
FROM sales GROUP BY stock"""

TAX_RESTATEMENT = f"""
WITH {FLAGGED_LINES},
taxed AS (SELECT *, CAST(printf('%.2f', total_sale_amount::DOUBLE * 0.05) AS DECIMAL(10,2)) AS due FROM stored_sales)
SELECT strftime(sale_date, '%Y-%m') AS sale_month, billing_country, count(*) AS total_sales,
       count(*) FILTER (total_tax IS DISTINCT FROM due) AS misstated_sales, sum(total_tax) AS declared_tax, sum(due) AS due_tax,
       sum(due) - sum(total_tax) AS tax_difference
FROM taxed LEFT JOIN wh_payments USING (payment_id) GROUP BY ALL"""

PRODUCT_RECOMMENDATIONS = f"""
WITH pairs AS ({PRODUCT_AFFINITY}),
links AS (SELECT product_a AS x, product_b AS y, confidence_a_to_b AS c FROM pairs UNION ALL SELECT product_b, product_a, confidence_b_to_a FROM pairs),
owned AS (SELECT DISTINCT customer_id, product_id FROM wh_sales),
scored AS (
  SELECT customer_id, y AS product_id, max(c) AS score FROM owned JOIN links ON x = product_id
  WHERE (customer_id, y) NOT IN (SELECT (customer_id, product_id) FROM owned) GROUP BY ALL)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS position, product_id, score
FROM scored QUALIFY position <= 10"""

CUSTOMER_ERASURE = """
WITH c AS (
  SELECT *, created_at < DATE '2024-01-01' AND customer_id NOT IN (SELECT customer_id FROM wh_sales WHERE sale_date >= DATE '2024-01-01') AS idle,
         customer_id IN (SELECT customer_id FROM wh_sales) AS sold
  FROM wh_customers)
SELECT customer_id, CASE WHEN idle THEN 'erased' ELSE first_name END AS first_name, CASE WHEN idle THEN 'erased' ELSE last_name END AS last_name,
       CASE WHEN idle THEN 'erased' ELSE email END AS email, CASE WHEN NOT idle THEN phone END AS phone, country, region, created_at
FROM c WHERE sold OR NOT idle"""

ANALYSIS_SQL = {
    "tax_restatement": TAX_RESTATEMENT,
    "product_recommendations": PRODUCT_RECOMMENDATIONS,
    "customer_erasure": CUSTOMER_ERASURE,
    "sales_trend": SALES_TREND,
    "customer_segments": CUSTOMER_SEGMENTS,
    "customer_location_history": CUSTOMER_LOCATION_HISTORY,
    "product_affinity": PRODUCT_AFFINITY,
    "load_reconciliation": LOAD_RECONCILIATION,
    "rule_change_impact": RULE_CHANGE_IMPACT,
    "warehouse_repair": WAREHOUSE_REPAIR,
    "return_rates": RETURN_RATES,
}
