"""Building blocks for preparing large text corpora for language-model training.

Each module holds one operator that works on any DataFrame; :mod:`.jobs` applies
them to whole tables below a folder.
"""
