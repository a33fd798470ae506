"""Training-data operators: language, quality, deduplication, decontamination, mixing, extraction and formatting."""
