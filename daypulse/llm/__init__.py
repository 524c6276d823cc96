"""Jobs that prepare text for language-model training.

Each module holds one operator over a table of documents (or pages):
deduplication, decontamination, quality control, mixing and sharding. Nothing
else in the library depends on this subpackage.
"""
