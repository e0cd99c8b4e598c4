"""Batch maximum inner product search (MIPS) over embeddings."""
