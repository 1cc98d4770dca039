"""lexis: a Spark-native term-weighting and ranked keyword-search engine.

Text files become an inverted index (term, doc, tf, df); each posting is weighted
by tf / df; the index is kept as a term-clustered Parquet table or a versioned cell
store that can be reloaded; and all-words keyword queries are answered singly or
as a whole table of queries. Every operator is a DataFrame transformation built
from Spark's own functions.
"""

__version__ = "0.1.0"
