"""Column expressions: strict dates, text, labels, logits, request payloads and flags."""
