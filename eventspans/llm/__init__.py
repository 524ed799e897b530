"""Text corpus preparation for language model training.

Per-document operators return their input with an added struct column named by `into`, replacing any existing column
with that name. All other columns pass through unchanged, regardless of their names.
Duplicate rows get identical results, null text is treated as empty, and an empty input produces an empty output.
"""
