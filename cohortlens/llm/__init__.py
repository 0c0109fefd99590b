"""Text corpus preparation for language-model training: extract, filter, deduplicate, mix, pack and shard.

The rest of the library does not depend on this package.
"""
