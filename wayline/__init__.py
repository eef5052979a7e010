"""wayline: windowed word counts and ordered route detection on Spark.

The library reads raw text lines and transport legs, counts words over
tumbling and sliding time windows, and finds time-bounded chains of
connected legs (routes) per product.  Every job is a plain DataFrame
transformation that Spark plans and distributes; streaming jobs run on
Structured Streaming with checkpoints.

Subpackages:

* ``functions``  Column expressions: tokenizers and text renderers.
* ``sources``    Declared schemas and readers for batch and stream input.
* ``operators``  DataFrame -> DataFrame building blocks.
* ``streaming``  Stream runners, end-of-input flushing and keyed upserts.
* ``plans``      Whole jobs that read a folder of tables and return results.
"""

__version__ = "0.1.0"
