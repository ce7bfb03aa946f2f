"""Text preprocessing for language model training: extraction, filtering, deduplication, tokenization and packing.

Nothing else in the library depends on this package. Unless its docstring says otherwise, every operator

- processes texts without truncation, treats null as an empty string, and replaces invalid UTF-8 with U+FFFD;
- returns a result per input row, so duplicate rows give duplicate results and empty input gives empty output;
- passes other columns through, including nulls, but overwrites any that share a name with an output column.
"""
