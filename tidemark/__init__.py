"""tidemark: replayable message-log ingestion on Spark.

The library reads partitioned message logs in fixed-interval batches, keeps an
offset ledger (the range of offsets every batch read from every partition),
restarts from the beginning, a checkpoint or any recorded batch, and loads a
JSON status feed into a warehouse table without duplicating rows on a retry.

Everything is expressed as DataFrame transformations so that Catalyst plans
the work; the streaming jobs wrap the same transformations in
Structured Streaming ``foreachBatch`` callbacks.
"""

__version__ = "0.1.0"
