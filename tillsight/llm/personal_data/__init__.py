"""PII detection and masking using pattern matching and a character-level BiLSTM-CRF."""
