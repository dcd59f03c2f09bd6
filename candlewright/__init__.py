"""candlewright: Spark-native analytics for short-horizon binary prediction markets.

The package turns captured quote and exchange messages into aligned, labelled
tick tables, derives bar indicators and model features, fits and scores
probability models, replays entry signals, stop-loss exits and settlement, and
reports on strategy performance and data quality, in batch and on streams.

Layout:
  sources/    readers, decoders of raw payloads, and sinks
  functions/  reusable column expressions and distributed ordered scans
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end jobs of (spark, data_dir) -> DataFrame
  streaming/  Structured Streaming twins of the batch jobs
"""

__version__ = "0.1.0"
