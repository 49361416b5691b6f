"""Preparing text for training language models: filtering, deduplication,
decontamination, chat formatting and packing of whole corpora."""
