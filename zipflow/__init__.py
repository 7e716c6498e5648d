"""zipflow: listing-view analytics by ZIP code on Spark.

Raw view events (JSON lines from an archive or a live topic) are cleaned
into typed activity rows, counted per house ZIP and per viewer-to-listing
ZIP pair by hour, day and second, kept as keyed Parquet views, and queried
for history, popularity, viewer origins and a live feed.  Monthly market
tables (sales and home values) are reshaped for enrichment and for drawing
ZIPs in proportion to sales.

Everything is expressed with DataFrames, Spark SQL functions and Structured
Streaming; no Python UDF runs on the hot path.
"""

__version__ = "0.1.0"
