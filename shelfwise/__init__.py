"""shelfwise: a Spark-native retail supply-chain ELT and analytics library.

Raw landing tables (suppliers, warehouses, stores, products, inventory
snapshots, point-of-sale shards and shipments) are typed once, refined through
bronze, silver and gold layers with a data-quality gate after each, and feed a
set of inventory, sales and delivery analytics. Everything is expressed with
the DataFrame API so Catalyst and the adaptive planner choose the physical
plan.
"""

__version__ = "0.1.0"
