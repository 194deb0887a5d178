"""wakeline: vessel trajectory analytics on Spark DataFrames.

The library turns a feed of transponder position fixes ("pings") plus landing
records, a transponder-to-vessel link table, a vessel register and harbour
polygons into a published vessel trail: fleet selection, cleaning, harbour
tagging, trip segmentation, vessel identity, map layers and snapshots, in batch
or refreshed through Structured Streaming.

Every operator is a function from DataFrames to DataFrames; composite jobs live
in :mod:`wakeline.plans`, streaming jobs in :mod:`wakeline.streaming`.
"""

__version__ = "0.1.0"
