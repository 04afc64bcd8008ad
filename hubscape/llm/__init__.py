"""Training data preparation for language models: filtering, deduplication, mixing, packing and search.

Each module implements one DataFrame operator; :mod:`hubscape.llm.jobs` applies them to the corpus tables.
Nothing else in the library depends on this package.
"""
