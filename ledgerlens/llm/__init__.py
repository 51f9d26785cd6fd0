"""Text-corpus operators: fingerprints, quality, tokens, duplicates, extraction, personal data and packing."""
