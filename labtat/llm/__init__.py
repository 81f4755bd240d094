"""Training-data preparation: filters, deduplication, scoring and tokenising of text tables."""
