"""Training-data preparation: operators that clean, deduplicate, mix and encode text corpora.

Every module holds one operator with a general interface over DataFrames and a query
function taking (spark, data_dir) that applies it to a folder of Parquet tables.
"""
