"""tidemill: Spark jobs for survey reporting, product-listing extraction and a rating recommender.

The library is a set of plain ``DataFrame -> DataFrame`` and ``Column -> Column``
functions grouped by what they touch:

* ``functions``  column expressions (number and price parsing, HTML card walking)
* ``operators``  reusable relational building blocks (ranking, top-k, pivots, row index)
* ``sources``    readers and writers (CSV, JSON, catalog tables, JDBC, page folders)
* ``plans``      the reports and jobs themselves
* ``streaming``  Structured Streaming ingestion, routing and sinks
"""

__version__ = "0.1.0"
