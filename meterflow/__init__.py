"""meterflow: fleet analytics for pulse-output utility meters on Apache Spark.

The package turns raw device messages, switch edges and stored warehouse rows
into usage tables, time-zone-aware usage reports, device-health reports and
dashboard summaries for every site of a fleet at once.  Every public function
takes and returns Spark DataFrames (or writes them), so the same code runs on a
laptop in ``local[*]`` mode and on a large cluster.

Sub-packages:

* ``sources``   - readers with fixed schemas, warehouse tables, history import, exports
* ``functions`` - column expressions (local time labels, unit conversions, comparisons)
* ``operators`` - DataFrame-in / DataFrame-out building blocks
* ``plans``     - named end-to-end jobs over a folder of tables
* ``streaming`` - Structured Streaming forms of ingest, deduplication and pulse jobs
"""

__version__ = "0.1.0"
