"""Operators for preparing language-model training data: licence scans, toxicity and quality
scores, tool-call linking, source mixing, token counts, benchmark decontamination, URL filters,
near-duplicate removal and document fingerprints."""
