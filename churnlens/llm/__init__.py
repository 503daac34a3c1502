"""Text-corpus preparation: filtering, deduplication, mixing and packing of documents."""
