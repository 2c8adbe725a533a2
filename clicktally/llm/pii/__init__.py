"""PII detection and masking with regex patterns, plus a semi-Markov CRF for what they miss."""
