"""Incremental maintenance of mart tables from streamed input."""
