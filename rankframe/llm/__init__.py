"""Jobs that prepare text for language-model training: filters, duplicates, formats, packing."""
