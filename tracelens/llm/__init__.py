"""Preparation of text corpora for language-model training.

One module per operator (exact duplicates, near duplicates, sharding, licence notices, main
text of web pages, token counts, benchmark decontamination, tokenizing, web archives, quality
scores, SimHash groups, ranked search, conversation prefix trees); :mod:`tracelens.llm.jobs`
applies them to the tables under a root folder.
"""
