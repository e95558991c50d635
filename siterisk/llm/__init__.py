"""Preparing text corpora for language-model training: filters, deduplication, decontamination, token counts and packing."""
