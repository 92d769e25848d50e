"""The daily FTE job as Structured Streaming queries over staged schedule and slot rows."""
