"""clickrank: session-based product recommendation and clickstream analytics on Spark.

The package turns nested browsing histories (item views and text searches) into
event tables, profiles what shoppers view against what they buy, and ranks the
items each session is most likely to buy with popularity baselines, implicit
matrix factorisation and search-to-title embedding similarity, scored by graded
NDCG. Every operator is a function over Spark DataFrames.
"""

__version__ = "0.1.0"
