"""reelstats: rating analytics on Spark DataFrames.

Mean ratings and counts by movie, genre, rater segment and time; data-quality
checks and loaders for delivered text files; ranking, similarity, approximate
statistics, rating models; batch reports and streaming updates. Every job is a
lazy DataFrame plan of built-in Spark operators.
"""

__version__ = "0.1.0"
