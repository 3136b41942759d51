"""Prepare text for training language models: filter, score, deduplicate, mix, tokenize and shard it.

Every operator takes a DataFrame and its input column names. Unless documented otherwise, null text is
treated as empty, text is not truncated, each input row produces one output row (duplicates are preserved),
empty input produces empty output, and an output column overwrites any input column with the same name.
"""
