"""kibble: a Spark-native retail sales warehouse and reporting engine.

Delivered CSV feed files are loaded into a flat staging table, typed, modelled
as a snowflake warehouse (eleven dimensions and one sales fact with
deterministic hash keys), and summarized in nineteen reports and thirteen
declared marts. Every step is a DataFrame-to-DataFrame function over native
Spark expressions; ``kibble.jobs`` wires them to tables on storage.
"""

__version__ = "0.1.0"
