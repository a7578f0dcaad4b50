"""Reference SQL (DuckDB dialect) stating what queries return.

Each statement runs over views named after the tables. The statements are
independent restatements of the jobs' rules, used to test the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


STAGED_PRODUCTS = _sql("staged_products")
STAGED_CUSTOMERS = _sql("staged_customers")
STAGED_SALES = _sql("staged_sales")

# Revenue rounded to four places: sums of doubles depend on their order.
MONTHLY_SALES = _sql("monthly_sales")

# The end-to-end chains restated from the staging statements: stage, drop
# every repeated key, then merge or append.
DELIVERIES_TO_FACTS = f"""
WITH staged AS ({STAGED_SALES}
),
src AS (SELECT * FROM staged WHERE transaction_id IN (SELECT transaction_id FROM staged GROUP BY transaction_id HAVING count(*) = 1))
SELECT transaction_id, product_id, customer_id, amount, "timestamp" FROM fact_sale
UNION ALL
SELECT * FROM src WHERE transaction_id NOT IN (SELECT transaction_id FROM fact_sale)
"""

DELIVERIES_TO_DIM_PRODUCT = f"""
WITH staged AS ({STAGED_PRODUCTS}
),
src AS (SELECT * FROM staged WHERE product_id IN (SELECT product_id FROM staged GROUP BY product_id HAVING count(*) = 1))
SELECT product_id, product_name, category, price FROM dim_product WHERE product_id NOT IN (SELECT product_id FROM src)
UNION ALL
SELECT product_id, product_name, category, price FROM src
"""

DELIVERIES_TO_DIM_CUSTOMER = f"""
WITH staged AS ({STAGED_CUSTOMERS}
),
src AS (SELECT * FROM staged WHERE customer_id IN (SELECT customer_id FROM staged GROUP BY customer_id HAVING count(*) = 1))
SELECT customer_id, name, region, signup_date, valid_from, valid_to FROM dim_customer
WHERE customer_id NOT IN (SELECT customer_id FROM src)
UNION ALL
SELECT s.customer_id, s.name, s.region, s.signup_date,
       CASE WHEN d.customer_id IS NULL THEN DATE '2026-01-05' ELSE d.valid_from END,
       CASE WHEN d.customer_id IS NULL THEN NULL ELSE d.valid_to END
FROM src s LEFT JOIN dim_customer d ON s.customer_id = d.customer_id
"""

# Rebuilt from the landing alone: staging starts empty, so every staged key
# is unique and the facts are the staged sales.
REBUILT_FACTS = STAGED_SALES.replace(
    "FROM stage_sale s LEFT JOIN", "FROM (SELECT * FROM stage_sale WHERE false) s LEFT JOIN"
).replace("(SELECT transaction_id FROM stage_sale)", "(SELECT transaction_id FROM stage_sale WHERE false)")

ORACLE_SQL = {
    "staging_load_products": STAGED_PRODUCTS,
    "staging_load_customers": STAGED_CUSTOMERS,
    "staging_load_sales": STAGED_SALES,
    "purge_staging_products": _sql("purged_products"),
    "purge_staging_customers": _sql("purged_customers"),
    "purge_staging_sales": _sql("purged_sales"),
    "warehouse_load_products": _sql("merged_products"),
    "warehouse_load_customers": _sql("merged_customers"),
    "warehouse_load_sales": _sql("appended_facts"),
    "warehouse_load_rerun": _sql("merged_customers"),
    "dimension_replace_restart": _sql("merged_products"),
    "fact_append_resume": _sql("appended_facts"),
    "deliveries_to_facts": DELIVERIES_TO_FACTS,
    "deliveries_to_dim_product": DELIVERIES_TO_DIM_PRODUCT,
    "deliveries_to_dim_customer": DELIVERIES_TO_DIM_CUSTOMER,
    "rebuild_from_landing": REBUILT_FACTS,
    "staging_load_restart": STAGED_SALES,
    "append_facts_by_range": _sql("appended_facts"),
    "merge_bucketed_products": _sql("merged_products"),
    "merge_bucketed_customers": _sql("merged_customers"),
    "infer_feed_types": _sql("feed_column_types"),
    "csv_write": "SELECT transaction_id, product_id, customer_id, amount, \"timestamp\" FROM fact_sale",
    "csv_append": "SELECT delivery_id, line_no, transaction_id, product_id, customer_id, amount, \"timestamp\" FROM sale_feed",
}
