"""sparkmarts: Spark-native ETL and analytics for payments, retail, job postings,
attendance and passenger data.

Every transform is a plain ``DataFrame -> DataFrame`` or ``Column -> Column``
function built from Spark SQL expressions, so the same code serves batch jobs
and Structured Streaming queries and stays inside whole-stage code generation.

Sub-packages:

* ``functions`` - column expressions (JSON, clocks, text, rounding, times)
* ``sources`` / ``sinks`` - reading landed tables and streams, writing tables
* ``operators`` - domain transforms (fraud, retail, postings, attendance,
  passengers, data quality, machine learning)
* ``plans`` - runnable jobs ``(spark, tables_dir) -> DataFrame``
* ``streaming`` - Structured Streaming jobs over the payment message feed
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
