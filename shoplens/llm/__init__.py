"""Training-data preparation on Spark: text extraction, filtering, de-duplication, privacy,
tokenised output, packing and sharding of document tables.

Operators take and return DataFrames; `queries` applies them to a data folder's tables.
Nothing else in the library imports this subpackage.
"""
