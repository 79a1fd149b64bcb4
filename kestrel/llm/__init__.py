"""Operators for preparing training text at corpus scale, each usable alone on any DataFrame.

mixing             sources mixed to target weights in equal-token blocks
warc               seekable compressed web archives, written and read in parallel
repeats            removal of long byte strings that occur more than once
url_filter         host rules and a character model that judges URLs
html_text          main text of web pages
contamination      benchmark passages found in documents
top_k              exact nearest vectors by inner product
language           language identification
near_duplicates    groups of near-identical documents
token_counts       token counts of a byte-pair vocabulary
conversation_trie  shared beginnings of conversations
exact_duplicates   identical texts, by recipes of content-defined chunks
spelling           rare spellings of frequent words
"""
