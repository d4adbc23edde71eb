"""revlens: review analytics on Spark.

Builds weakly labelled review/description pairs, encodes texts as word
pieces, trains and evaluates stand-in classifiers with MLlib, and scores
tables or streams of scoring requests into prediction logs.
"""

__version__ = "0.1.4"
