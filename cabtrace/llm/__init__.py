"""Text preprocessing for language model training: filter, deduplicate, scrub, tokenize and store.

Nothing else in cabtrace depends on this package.
"""
