"""Training data preparation for language models: extract, filter, deduplicate, mix, encode, shard.

Nothing else in the library depends on this subpackage.
"""
