"""ticklake: market-ticker analytics on Spark.

Raw ticker snapshots ("ticks") land as JSON envelopes, are typed and
deduplicated into a silver table, and feed four gold analyses: OHLC candles,
spike and drop alerts, a base-100 comparison of two assets and the distance
from the reported VWAP.  Every job is a composable DataFrame function; I/O
stays at the edges so batch, incremental and streaming runs share the logic.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
