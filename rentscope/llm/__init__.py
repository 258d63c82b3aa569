"""Operators for preparing language-model training text.

Each module holds one operator over DataFrames of texts: quality rules, near
duplicate joins, benchmark decontamination, personal data, source mixing,
licences, quality scores, languages, URL filters, token counts, shards, Merkle
manifests and periodic runs.
``rentscope.llm.jobs`` applies them to the stored tables.
"""
