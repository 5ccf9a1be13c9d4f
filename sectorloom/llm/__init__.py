"""Text corpus preprocessing for language-model training: filtering, deduplication and packing.

Operators take DataFrames with an integer ``doc_id`` and a ``text`` column. Row-wise operators
preserve the other columns, overwriting any that share a name with an output column. The rest of
the library does not depend on this package.
"""
