"""callscope: voice-call event analytics on Spark.

Landing CSV/JSON call events are typed, deduplicated and pivoted into one row
per call; fact tables, data-quality checks and company/caller reports are
built from there. Every operator is a plain ``DataFrame -> DataFrame`` function
over Spark's DataFrame and Structured Streaming APIs, so Catalyst plans the
whole chain and executors do all row work.
"""

__version__ = "0.1.0"
