"""Detect and redact personally identifiable information (PII).

`patterns` defines strict formats that are always redacted, and loose ones that generate overlapping candidates.
`features` extracts each candidate's format and context features, `boosting` trains a model to score them, and
`detector` calibrates the scores and selects spans. `examples` generates labelled texts for an unlabelled corpus.
"""
