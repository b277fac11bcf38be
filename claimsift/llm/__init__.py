"""Text corpus preparation for language model training: filtering, deduplication, mixing, tokenization and archiving.

The operators share two conventions. Null text is treated as an empty string. Columns added by an operator overwrite
input columns of the same name, and all other columns pass through regardless of their names.
"""
