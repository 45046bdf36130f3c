"""Text corpus preparation for model training: filtering, deduplication, archives and token ids."""
