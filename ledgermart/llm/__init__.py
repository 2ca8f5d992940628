"""Prepare text for language-model training: filtering, deduplication, tokenisation and file I/O.

The rest of the library does not depend on this package. Its operators share three conventions:

- Null text is treated as an empty string.
- Ids are integers that may be null or duplicated. A null id is never preferred to a non-null one.
- An output column replaces an input column of the same name; no other names can collide.
"""
