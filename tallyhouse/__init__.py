"""tallyhouse: a retail sales warehouse maintained with Apache Spark.

CSV deliveries of products, customers and sales land with a delivery log.
The jobs in :mod:`tallyhouse.plans` validate each delivery, upsert accepted
ones into staging tables (last line per key wins, only supplied columns
change), purge repeated staging keys, merge the product and customer
dimensions (Type 1) and append unseen transactions to the fact table
(first write wins). Every step is a DataFrame plan; nothing is collected to
the Spark driver.
"""

from tallyhouse.entities import CUSTOMER, ENTITIES, PRODUCT, SALE, Entity, entity

__all__ = ["CUSTOMER", "ENTITIES", "PRODUCT", "SALE", "Entity", "entity"]
