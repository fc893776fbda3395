"""lakeload: load landed JSON, CSV and Parquet files into partitioned Spark tables.

For each data interval the library discovers the datasets that arrived under
``landing/<interval>/<dataset>/``, detects their file format, stamps every row
with the load date (``ingested_date``), creates or widens the target table as
schemas change and replaces only that date's partition, so reruns are safe.

Subpackages:

* ``sources``    listing and discovery of landed objects, batch readers, staging
* ``functions``  column and type rules used by the loads (pure schema logic)
* ``operators``  table operations, the loads themselves and table analytics
* ``streaming``  continuous loading of objects as they arrive
* ``plans``      ready-made jobs over the four landing tables of a test-data folder
"""

__version__ = "0.1.0"
