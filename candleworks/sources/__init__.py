"""Data sources and sinks: input tables, topics, the exchange and job output folders."""
