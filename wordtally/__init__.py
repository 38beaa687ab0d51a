"""wordtally: word analytics over message topics, line streams and word spouts on Spark.

The same DataFrame operators serve batch jobs over stored tables and checkpointed
Structured Streaming jobs over live sources:

* ``wordtally.sources``    - readers for topic records, socket lines, spout tuples, seed counts
* ``wordtally.functions``  - column expressions: UTF-8 checks, tokenizing, 5-second batches
* ``wordtally.operators``  - DataFrame -> DataFrame operators (counts, rankings, running sums, audits)
* ``wordtally.streaming``  - incremental jobs with versioned state under a checkpoint folder
* ``wordtally.plans``      - ready-made jobs taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
