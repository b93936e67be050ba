"""Operators that prepare text corpora for language-model training, each a Spark job.

``queries`` holds one function of (spark, folder) per operator; the other modules hold the
operators themselves, which take and return DataFrames."""
