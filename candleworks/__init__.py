"""Market candle ingestion, stream control, logging and analysis on Apache Spark."""
